WITH scores (owner, document_id, score_type, score_value, score_reference_date, score_source) AS (
    SELECT document_id, document_id, instrument, score, form_date, 'FORM_INITIAL'
    FROM form_scores WHERE form_index = 0 AND score IS NOT NULL
    UNION ALL
    SELECT owner, document_id, instrument, score, last_access, 'JOURNEY_AGGREGATE'
    FROM coded_journeys WHERE score_text IS NOT NULL AND is_owned
)
SELECT
    owner AS participant_master_id, document_id AS source_document_id, 'RESOLVED_DOCUMENT' AS id_reconciliation_status,
    * EXCLUDE (owner, document_id),
    if(score_value IS NULL, 'FAIL', if(score_reference_date IS NULL, 'WARN', 'OK')) AS score_quality_flag
FROM scores
