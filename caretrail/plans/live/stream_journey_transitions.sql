WITH changes AS (
    SELECT DISTINCT *, try_cast(json_data AS JSON) AS payload,
        CASE WHEN operation = 'DELETE' THEN 'DELETED'
            ELSE coalesce(MAP {'true': 'ACTIVE', 'false': 'INACTIVE'}[lower(trim(payload ->> '$.enabled', blanks))],
                'UNKNOWN')
        END AS to_status
    FROM logged_changes JOIN settings ON true WHERE collection = 'journeys'
)
SELECT document_name, event_id, changed_at,
    nullif(regexp_extract(document_name, 'documents/users/([^/]*)', 1), '') AS participant_master_id,
    lag(to_status) OVER (PARTITION BY document_name ORDER BY changed_at, event_id) AS from_status, to_status,
    try_cast(regexp_extract(trim(payload ->> '$.lastSession', blanks), '^[+-]?[0-9]+$') AS BIGINT)
        AS last_session_number
FROM changes
QUALIFY from_status <> to_status
