SELECT
    participant_id, instrument,
    row_number() OVER (
        PARTITION BY participant_id, instrument
        ORDER BY score_timestamp DESC NULLS LAST, source_document_id DESC NULLS LAST, source_document_name DESC
    ) AS rn,
    scores.score_total AS score, score_timestamp AS data_avaliacao, score_source AS fonte, source_document_name,
    if(rn = 1, 'Atual', 'Histórico') AS status_score, contexto
FROM cur_score_d2 AS scores JOIN score_context USING (source_document_name, instrument)
WHERE instrument <> 'OTHER_JOURNEY'
