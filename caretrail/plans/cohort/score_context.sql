WITH paths AS (SELECT *, string_split(source_document_name, '/') AS segments FROM cur_score_d2)
SELECT source_document_name, instrument, score_total,
    CASE WHEN source_document_name = '' THEN 'Vínculo não observável'
        WHEN source_document_name NOT LIKE '%journeys/%' THEN 'Triagem/Baseline'
        ELSE coalesce('Sessão ' || segments[list_position(segments, 'sessions') + 1], 'Jornada') END AS contexto
FROM paths
