WITH paths AS (
    SELECT unnest([
        'createdAt', 'createdAt._seconds', 'createdAt.seconds', 'created_at', 'entered_at', 'registration_date',
        'first_submission_at', 'forms[0].date._seconds'
    ]) AS json_path
), found AS (SELECT json_path, document_id, payload -> ('$.' || json_path) AS value FROM paths
    LEFT JOIN user_fields ON true)
SELECT
    json_path, count(document_id) AS total_rows, count(DISTINCT document_id) AS distinct_ids,
    count(*) FILTER (json_type(value) <> 'NULL') AS present,
    count(*) FILTER (json_type(value) NOT IN ('NULL', 'OBJECT', 'ARRAY')) AS scalar,
    count(try_cast(regexp_extract(trim(value ->> '$', blanks), '^[+-]?[0-9]+$') AS BIGINT)) AS castable
FROM found JOIN settings ON true
GROUP BY ALL
