-- The distinct session changes other than deletions.
SELECT DISTINCT document_name, event_id, changed_at,
    json_value(try_cast(path_params AS JSON), '$.userId') ->> '$' AS owner,
    lower(trim(try_cast(json_data AS JSON) ->> '$.isCompleted', blanks)) IS NOT DISTINCT FROM 'true'
    AND lower(trim(try_cast(old_data AS JSON) ->> '$.isCompleted', blanks)) IS DISTINCT FROM 'true' AS is_completion
FROM logged_changes JOIN settings ON true
WHERE collection = 'sessions' AND operation <> 'DELETE'
