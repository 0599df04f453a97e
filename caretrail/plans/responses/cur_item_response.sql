SELECT
    attempt_id, item_id, participant_master_id, template_id, item_code, response_id,
    make_timestamp(epoch_us(responded_at)) AS responded_at,
    nullif(trim(r.response_value, blanks), '') AS response_value,
    CASE WHEN coalesce(trim(r.response_value, blanks), '') = '' THEN 'BLANK'
        WHEN len(allowed_values) > 0 AND NOT list_contains(allowed_values, trim(r.response_value, blanks)) THEN 'INVALID'
        ELSE 'VALID' END AS response_status,
    count(*) OVER (PARTITION BY attempt_id, item_id) AS versions
FROM flow_responses AS r JOIN flow_attempts USING (attempt_id) JOIN meta_item USING (item_id, template_id)
    JOIN cur_participant ON participant_master_id = user_id JOIN settings ON true
QUALIFY row_number() OVER (PARTITION BY attempt_id, item_id ORDER BY r.responded_at DESC NULLS LAST, response_id DESC) = 1
