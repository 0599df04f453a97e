WITH creations AS (
    SELECT DISTINCT collection, document_name, event_id, changed_at, try_cast(json_data AS JSON) AS payload
    FROM logged_changes WHERE collection IN ('notifications', 'patient_feedback') AND operation = 'CREATE'
), requests AS (
    SELECT collection, document_name, event_id, changed_at AS requested_at,
        CASE WHEN collection = 'notifications' THEN 'MESSAGING'
            WHEN lower(trim(payload ->> '$.type', blanks)) = 'help_request' THEN 'CARE_TEAM'
            ELSE 'RESEARCH' END AS requester_role,
        if(collection = 'notifications', 'phone', 'email') AS requested_field,
        json_value(payload, if(collection = 'notifications', '$.userId', '$.patientId')) ->> '$' AS participant_master_id
    FROM creations JOIN settings ON true
)
SELECT requests.* EXCLUDE (participant_master_id), surrogate_key, health_unit_key,
    CASE WHEN requester_role = 'RESEARCH' THEN 'DENIED_ROLE' WHEN surrogate_key IS NULL THEN 'UNKNOWN_SUBJECT'
        WHEN consented IS NOT TRUE THEN 'NO_CONSENT'
        WHEN NOT if(requested_field = 'phone', has_phone, has_email) THEN 'NO_VALUE' ELSE 'GRANTED' END AS outcome
FROM requests LEFT JOIN pii_segregation USING (participant_master_id)
