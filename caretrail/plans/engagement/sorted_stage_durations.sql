-- The durations whose quantiles approx_stage_time_quantiles estimates.
WITH people AS (
    SELECT health_unit_key, created_at,
        (SELECT form_date FROM user_forms WHERE document_id = p.participant_master_id AND form_index = 0)
            AS screened_at,
        (SELECT min(completed_at) FROM session_event_times WHERE participant_master_id = p.participant_master_id)
            AS completed_at
    FROM cur_participant AS p
), durations (stage, health_unit_key, hours) AS (
    SELECT 'SIGNUP_TO_SCREENING', health_unit_key, (epoch_us(screened_at) - epoch_us(created_at)) / 3600e6 FROM people
    UNION ALL
    SELECT 'SIGNUP_TO_FIRST_COMPLETION', health_unit_key, (epoch_us(completed_at) - epoch_us(created_at)) / 3600e6
        FROM people
    UNION ALL
    SELECT 'BETWEEN_COMPLETIONS', health_unit_key, hours_since_previous
    FROM session_event_times JOIN cur_participant USING (participant_master_id)
)
SELECT stage, if(grouping(health_unit_key) = 1, 'GLOBAL', 'UNIT') AS scope, health_unit_key,
    list(hours ORDER BY hours) AS hours
FROM durations
WHERE hours >= 0
GROUP BY stage, ROLLUP (health_unit_key)
