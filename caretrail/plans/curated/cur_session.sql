SELECT
    participant_master_id, owner AS source_user_id, 'RESOLVED_DOCUMENT' AS id_reconciliation_status, journey_id,
    document_id AS session_document_id, s.session_number, json_value(payload, '$.name') ->> '$' AS session_name,
    s.is_completed, status.session_status, NULL::TIMESTAMP AS event_timestamp
FROM owned_sessions AS s JOIN session_status AS status USING (document_name)
