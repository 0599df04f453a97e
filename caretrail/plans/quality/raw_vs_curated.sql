SELECT 'bruto_total' AS fonte, count(*) AS n FROM user_documents
UNION ALL SELECT 'curado_participante_v1', count(*) FROM cur_participant
