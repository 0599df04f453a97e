SELECT rows.* REPLACE (placed.ubs_name AS ubs_name, placed.ubs_city AS ubs_city), protocol_status, ubs_status
FROM cohort_sessions AS rows
JOIN classify_adherence AS placed ON participant_master_id = user_id
    AND placed.ubs_name = coalesce(rows.ubs_name, 'NÃO RESPONDEU')
        AND placed.ubs_city = coalesce(rows.ubs_city, 'Não Respondeu')
