WITH notifications AS (
    SELECT user_id, lower(trim(payload ->> '$.status', blanks)) AS status,
        coalesce(nullif(lower(trim(json_value(payload, '$.channel') ->> '$', blanks)), ''), 'unknown') AS channel
    FROM current_messages JOIN settings ON true WHERE collection = 'notifications'
)
SELECT health_unit_key, channel, count(*) AS notifications, count(DISTINCT user_id) AS recipients,
    count(*) FILTER (status IN ('delivered', 'read')) AS delivered_count,
    count(*) FILTER (status = 'read') AS read_count,
    count(*) FILTER (status = 'failed') AS failed_count,
    100 * read_count / nullif(delivered_count, 0) AS read_pct
FROM notifications LEFT JOIN cur_participant ON participant_master_id = user_id
GROUP BY health_unit_key, channel
