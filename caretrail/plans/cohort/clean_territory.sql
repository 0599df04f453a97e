SELECT DISTINCT participant_master_id, health_unit_key,
    coalesce(ubs_name, 'NÃO RESPONDEU') AS ubs_name, coalesce(ubs_city, 'Não Respondeu') AS ubs_city
FROM participant_with_unit
WHERE coalesce(ubs_city NOT IN ('N/A', 'Fake City'), true)
