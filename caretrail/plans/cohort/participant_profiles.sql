SELECT DISTINCT ON (user_id)
    participant_master_id AS user_id, health_unit_key, ubs_name, ubs_city, created_at,
    coalesce(MAP {'FEMININO': 'Feminino', 'MASCULINO': 'Masculino', 'OUTRO': 'Outro'}[gender], 'Não informado')
        AS gender_label,
    phq_score, gad_score, coalesce(phq_nivel, 'N/D') AS phq_nivel, coalesce(gad_nivel, 'N/D') AS gad_nivel
FROM filter_cohort_cutoff
JOIN classify_adherence USING (participant_master_id, health_unit_key)
LEFT JOIN severity_bands ON participant_id = participant_master_id
WHERE protocol_status = 'Aderiu'
ORDER BY ubs_name, ubs_city
