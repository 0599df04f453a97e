SELECT changed_at::DATE AS activity_date, health_unit_key, count(*) AS changes,
    count(*) FILTER (is_completion) AS completions, count(DISTINCT owner) AS participants
FROM session_activity JOIN cur_participant ON participant_master_id = owner
GROUP BY ALL
