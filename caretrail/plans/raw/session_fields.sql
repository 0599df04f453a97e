-- The payload fields of the stored sessions.
SELECT
    document_name, document_id, changed_at, try_cast(json_data AS JSON) AS payload,
    json_value(try_cast(path_params AS JSON), '$.userId') ->> '$' AS owner,
    coalesce(nullif(trim(json_value(try_cast(path_params AS JSON), '$.journeyId') ->> '$', blanks), ''), 'UNK')
        AS journey_id,
    try_cast(regexp_extract(trim(payload ->> '$.sessionNumber', blanks), '^[+-]?[0-9]+$') AS BIGINT) AS session_number,
    coalesce(lower(trim(payload ->> '$.isCompleted', blanks)) = 'true', false) AS is_completed
FROM session_documents JOIN settings ON true
