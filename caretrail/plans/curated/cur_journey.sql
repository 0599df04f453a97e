SELECT
    owner AS participant_master_id, owner AS source_user_id, 'RESOLVED_DOCUMENT' AS id_reconciliation_status,
    document_id AS journey_id, journey_type, journey_status, last_session_number,
    score AS journey_score, last_access AS journey_updated_at
FROM coded_journeys
WHERE document_id IS NOT NULL AND is_owned
