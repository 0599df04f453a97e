-- What alert_treatment_trail returns, once the stored documents are swapped for the merged ones.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        ORDER BY alert_type, document_name, form_index NULLS FIRST, instrument NULLS FIRST, rule_id NULLS FIRST
    ) AS alert_number
    FROM all_alerts
), steps AS (
    SELECT DISTINCT document_name AS message, event_id, changed_at,
        json_value(try_cast(json_data AS JSON), '$.userId') ->> '$' AS user_id,
        MAP {'sent': 'ASSIGNED', 'delivered': 'IN_TREATMENT', 'read': 'RESOLVED', 'failed': 'OPEN'}
            [lower(trim(try_cast(json_data AS JSON) ->> '$.status', blanks))] AS status
    FROM logged_changes JOIN settings ON true
    WHERE collection = 'notifications' AND operation <> 'DELETE'
), trail AS (
    SELECT steps.*, alert_number
    FROM steps JOIN numbered ON participant_master_id = user_id AND event_at <= changed_at
    WHERE status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message, event_id ORDER BY event_at DESC, alert_number) = 1
)
SELECT alert_type, document_name, form_index, instrument, rule_id, alert_domain, participant_master_id, health_unit_key,
    alert_priority, event_at,
    CASE WHEN alert_domain = 'SUICIDE_RISK' THEN 'SUICIDE_RISK_CARE' WHEN health_unit_key = 'UNK_UHS' THEN 'CENTRAL'
        ELSE 'UNIT' END AS route,
    coalesce(last(status ORDER BY changed_at, message, event_id), 'OPEN') AS alert_status,
    count(status) AS actions, min(changed_at) AS first_action_at, max(changed_at) AS last_action_at
FROM numbered LEFT JOIN trail USING (alert_number)
GROUP BY ALL
