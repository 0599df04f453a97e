WITH users AS (
    SELECT *, try_cast(regexp_extract(
        trim(payload ->> '$.forms[0].scores[0].score', blanks), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            AS score
    FROM user_fields JOIN settings ON true
)
SELECT
    document_id,
    json_value(payload, '$.source') ->> '$' AS source_text,
    json_value(payload, '$.source.name') ->> '$' AS source_name,
    city,
    CASE WHEN isfinite(score) THEN score END AS first_score,
    CASE lower(payload ->> '$.isTestUser') WHEN 'true' THEN true WHEN 'false' THEN false END AS is_test_user,
    created_at,
    created_at_precise,
    CASE WHEN json_type(payload, '$.organization') = 'OBJECT' THEN payload ->> '$.organization' END AS organization_json
FROM users
