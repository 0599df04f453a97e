WITH feedback AS (
    SELECT user_id, created_at AS sent_at, type = 'help_request' AS is_request,
        lower(trim(payload ->> '$.source', blanks)) AS source
    FROM current_messages JOIN settings ON true
    WHERE collection = 'patient_feedback'
)
SELECT health_unit_key, count(*) FILTER (is_request) AS help_requests,
    count(DISTINCT user_id) FILTER (is_request) AS requesting_participants,
    max(sent_at) FILTER (is_request) AS last_request_at, count(*) FILTER (source = 'chatbot') AS chatbot_messages
FROM cur_participant LEFT JOIN feedback ON user_id = participant_master_id
GROUP BY ALL
