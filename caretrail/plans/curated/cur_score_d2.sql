WITH scores (participant_id, score_source, instrument, score_total, score_timestamp, source_document_id,
    source_document_name) AS (
    SELECT document_id, 'users_raw_latest', instrument, score, form_date, document_id, document_name
    FROM form_scores WHERE form_index = 0
    UNION ALL
    SELECT score_owner, 'journeys_raw_latest', instrument, score, last_access, document_id, document_name
    FROM coded_journeys JOIN owner_from_path USING (document_name)
    WHERE score_text IS NOT NULL AND score_owner IS NOT NULL
)
SELECT *, 'd2_v1' AS score_rule_version FROM scores
