SELECT document_name, session_number, is_completed,
    CASE WHEN is_completed THEN 'COMPLETED' WHEN session_number IS NULL THEN 'UNKNOWN'
        WHEN session_number = 1 THEN 'NOT_STARTED' ELSE 'IN_PROGRESS' END AS session_status
FROM session_fields
