-- The counts that approx_rolling_active_users estimates.
WITH visits AS (
    SELECT DISTINCT unnest(['UNIT', 'GLOBAL']) AS scope, unnest([health_unit_key, NULL]) AS unit,
        changed_at::DATE AS day, owner
    FROM session_activity JOIN cur_participant ON participant_master_id = owner
)
SELECT days.scope, days.unit AS health_unit_key, days.day AS activity_date,
    count(DISTINCT owner) FILTER (visits.day = days.day) AS active_1d, count(DISTINCT owner) AS active_7d
FROM (SELECT DISTINCT scope, unit, day FROM visits) AS days
JOIN visits ON visits.unit IS NOT DISTINCT FROM days.unit AND days.day - visits.day BETWEEN 0 AND 6
GROUP BY ALL
