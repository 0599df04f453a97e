WITH sent AS (
    SELECT DISTINCT document_name, event_id, json_value(try_cast(json_data AS JSON), '$.userId') ->> '$' AS user_id,
        changed_at AS sent_at
    FROM logged_changes JOIN settings ON true
    WHERE collection = 'notifications' AND operation = 'CREATE' AND trim(user_id, blanks) <> ''
)
SELECT sent.*, min(changed_at) AS completed_at,
    (epoch_us(min(changed_at)) - epoch_us(sent_at)) / 3600e6 AS hours_to_completion
FROM sent
LEFT JOIN session_activity ON is_completion AND owner = user_id AND changed_at BETWEEN sent_at
    AND sent_at + INTERVAL 48 HOUR
GROUP BY sent.document_name, sent.event_id, user_id, sent_at
