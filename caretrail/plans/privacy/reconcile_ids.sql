WITH users AS (
    SELECT document_name, document_id,
        [json_value(payload, '$.respondent_id') ->> '$', json_value(payload, '$.id') ->> '$', document_id] AS ids,
        list_position([trim(id, blanks) <> '' FOR id IN ids], true) AS tier
    FROM user_fields JOIN settings ON true
)
SELECT document_name, ids[tier] AS participant_master_id,
    coalesce('RESOLVED_' || ['RESPONDENT', 'USER', 'DOCUMENT'][tier], 'UNRESOLVED') AS id_reconciliation_status,
    coalesce(participant_master_id <> document_id, false) AS differs_from_document
FROM users
