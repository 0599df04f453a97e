WITH documents (source, id, payload) AS (
    SELECT 'SNAPSHOT', user_id, try_cast(json_data_user AS JSON) FROM flat_snapshot
    UNION ALL SELECT 'LIVE', document_id, payload FROM user_fields
), judged AS (
    SELECT source, id,
        try_cast(regexp_extract(trim(payload ->> '$.createdAt._seconds', blanks), '^[+-]?[0-9]+$') AS BIGINT)
            AS seconds,
        CASE WHEN seconds BETWEEN first_second AND last_second THEN seconds >= epoch(TIMESTAMP '2026-01-25') END
            AS recent,
        coalesce(
            'true' IN [lower(trim(mark, blanks))
                FOR mark IN payload ->> ['$.isTestUser', '$.isTest', '$.invalid', '$.organization.testEnvironment']]
            OR regexp_matches(lower(json_value(payload, '$.organization.city') ->> '$'),
                'test|fake|load|carga|break|quebra'),
            false) AS flagged,
        count(DISTINCT source) OVER (PARTITION BY id) AS sources
    FROM documents JOIN settings ON true
)
SELECT
    source, count(flagged) AS total_rows,
    count(flagged) FILTER (recent IS NULL) AS undated_rows,
    count(*) FILTER (NOT recent) AS rows_before,
    count(*) FILTER (recent) AS rows_from,
    count(*) FILTER (recent AND flagged) AS flagged_rows,
    count(*) FILTER (recent AND NOT flagged) AS kept_rows,
    count(DISTINCT id) AS total_users,
    count(DISTINCT id) FILTER (recent AND NOT flagged) AS kept_users,
    count(DISTINCT id) FILTER (sources = 1) AS users_only_here
FROM (VALUES ('SNAPSHOT'), ('LIVE')) AS listed (source) LEFT JOIN judged USING (source)
GROUP BY ALL
