-- The payload fields of the stored journeys.
WITH texts AS (
    SELECT
        document_name, document_id, changed_at, try_cast(json_data AS JSON) AS payload,
        CASE WHEN path_params IS NULL THEN regexp_extract(document_name, 'documents/users/([^/]*)', 1)
            ELSE json_value(try_cast(path_params AS JSON), '$.userId') ->> '$' END AS owner,
        json_value(payload, '$.type') ->> '$' AS type_text,
        json_value(payload, '$.enabled') ->> '$' AS enabled_text,
        json_value(payload, '$.score') ->> '$' AS score_text,
        coalesce(lower(payload ->> '$.isCompleted') = 'true', false) AS is_finished,
        try_cast(regexp_extract(trim(payload ->> '$.lastSession', blanks), '^[+-]?[0-9]+$') AS BIGINT)
            AS last_session_number,
        try_cast(regexp_extract(trim(payload ->> '$.lastAccess._seconds', blanks), '^[+-]?[0-9]+$') AS BIGINT)
            AS seconds,
        try_cast(regexp_extract(trim(score_text, blanks), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            AS number
    FROM journey_documents JOIN settings ON true
)
SELECT texts.* EXCLUDE (seconds, number),
    CASE WHEN seconds BETWEEN first_second AND last_second THEN make_timestamp(seconds * 1000000) END AS last_access,
    CASE WHEN isfinite(number) THEN number END AS score
FROM texts JOIN settings ON true
