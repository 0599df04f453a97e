WITH answers AS (
    SELECT r.*, CASE WHEN instrument = 'SRAP' AND response_value IN ('0', '1') THEN response_value = '1' END AS answer,
        coalesce(r.item_code = 'phq9' AND response_value IN ('1', '2', '3'), false) AS is_positive
    FROM cur_item_response AS r JOIN meta_item USING (item_id)
    WHERE response_status = 'VALID'
), flags AS (
    SELECT attempt_id, participant_master_id, health_unit_key, max(responded_at) AS assessed_at,
        bool_or(is_positive) AS phq9_positive,
        bool_or(answer) FILTER (item_code = 'ideation') AS ideation,
        bool_or(answer) FILTER (item_code = 'method') AS method,
        bool_or(answer) FILTER (item_code = 'plan') AS plan,
        bool_or(answer) FILTER (item_code = 'means') AS means,
        bool_or(answer) FILTER (item_code = 'meansAvailable') AS means_available,
        bool_or(answer) FILTER (item_code = 'timing') AS timing,
        bool_or(answer) FILTER (item_code = 'recentAttempt') AS recent_attempt
    FROM answers JOIN cur_participant USING (participant_master_id)
    WHERE answer IS NOT NULL OR is_positive
    GROUP BY ALL
)
SELECT *,
    CASE WHEN recent_attempt THEN 7 WHEN timing THEN 6 WHEN means_available THEN 5 WHEN means THEN 4 WHEN plan THEN 3
        WHEN method THEN 2 WHEN ideation THEN 1
        WHEN NOT coalesce(ideation, method, plan, means, means_available, timing, recent_attempt) THEN 0
    END::BIGINT AS stage,
    CASE WHEN ideation OR plan OR means OR means_available OR recent_attempt THEN 'PRIORITY'
        WHEN stage IS NULL THEN 'NOT_ASSESSED' ELSE 'NO_PRIORITY' END AS protocol_status
FROM flags
