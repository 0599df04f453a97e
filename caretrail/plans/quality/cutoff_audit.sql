WITH users AS (FROM user_fields JOIN flag_suspect_records USING (document_id)),
layered AS (
    SELECT 'RAW' AS layer, * FROM users
    UNION ALL SELECT 'CURATED', * FROM users WHERE document_id IN (SELECT participant_master_id FROM cur_participant)
), cases AS (
    FROM (VALUES ('RAW'), ('CURATED')) AS layers (layer),
        (VALUES (DATE '2026-01-01'), (DATE '2026-01-25'), (DATE '2026-01-28')) AS cutoffs (cutoff_date)
)
SELECT
    layer, cutoff_date, count(DISTINCT document_id) AS users,
    count(DISTINCT document_id) FILTER (created_at < cutoff_date) AS before_cutoff,
    count(DISTINCT document_id) FILTER (created_at >= cutoff_date) AS from_cutoff,
    count(DISTINCT document_id) FILTER (created_at IS NULL) AS undated,
    count(DISTINCT document_id) FILTER (created_at >= cutoff_date AND test_invalid_flag) AS flagged_from_cutoff,
    count(DISTINCT document_id) FILTER (is_test_record) AS test_true,
    count(DISTINCT document_id) FILTER (NOT is_test_record) AS test_false,
    count(DISTINCT document_id) FILTER (is_test_record IS NULL) AS test_null
FROM cases LEFT JOIN layered USING (layer)
GROUP BY layer, cutoff_date
