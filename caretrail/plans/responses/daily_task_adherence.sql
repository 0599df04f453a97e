WITH assigning AS (
    SELECT done.*, json_value(payload, '$.daily.shift') ->> '$' AS shift,
        [try_cast(regexp_extract(trim(day, blanks), '^[+-]?[0-9]+$') AS BIGINT)
            FOR day IN payload ->> ['$.daily.dayStart', '$.daily.dayEnd']] AS days
    FROM session_event_times AS done JOIN session_fields USING (document_name) JOIN settings ON true
        SEMI JOIN cur_participant USING (participant_master_id)
    WHERE completed_at IS NOT NULL
), tasks AS (
    SELECT *, unnest(generate_series(days[1], days[2])) AS day_number
    FROM assigning WHERE days[1] BETWEEN 0 AND 366 AND days[2] BETWEEN 0 AND 366
), opened AS (
    SELECT DISTINCT attempt_id, user_id AS participant_master_id, journey_id, session_number,
        make_timestamp(epoch_us(opened_at))::DATE AS task_date
    FROM flow_attempts JOIN meta_item USING (template_id) WHERE template_kind = 'DAILY_TASK'
)
SELECT document_name, day_number, participant_master_id, journey_id, session_number, task_date, shift,
    count(DISTINCT attempt_id) AS attempts, count(DISTINCT item_id) AS items_answered,
    min(responded_at) AS first_response_at,
    CASE WHEN items_answered > 0 THEN 'ANSWERED' WHEN task_date >= min(as_of)::DATE THEN 'PENDING'
        WHEN attempts > 0 THEN 'OPENED' ELSE 'MISSED' END AS task_status
FROM (SELECT *, completed_at::DATE + day_number::INT AS task_date FROM tasks) JOIN settings ON true
    LEFT JOIN opened USING (participant_master_id, journey_id, session_number, task_date)
    LEFT JOIN (SELECT attempt_id, item_id, responded_at FROM cur_item_response WHERE response_status = 'VALID')
        USING (attempt_id)
GROUP BY document_name, day_number, participant_master_id, journey_id, session_number, task_date, shift
