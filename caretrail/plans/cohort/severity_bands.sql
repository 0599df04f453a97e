SELECT
    participant_id, phq_score, gad_score,
    coalesce(['Sem depressão', 'Leve', 'Moderada', 'Moderadamente grave', 'Grave'][
        1 + (phq_score > 4)::INT + (phq_score > 9)::INT + (phq_score > 14)::INT + (phq_score > 19)::INT], 'N/D')
            AS phq_nivel,
    coalesce(['Mínima', 'Leve', 'Moderada', 'Grave'][
        1 + (gad_score > 4)::INT + (gad_score > 9)::INT + (gad_score > 14)::INT], 'N/D') AS gad_nivel
FROM current_scores
