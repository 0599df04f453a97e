SELECT DISTINCT ON (participant_id, instrument)
    participant_id, instrument, score_total, score_timestamp, score_source, source_document_id
FROM cur_score_d2
ORDER BY score_timestamp DESC NULLS LAST, source_document_id DESC NULLS LAST, source_document_name DESC
