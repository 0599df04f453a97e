WITH journeys AS (
    SELECT j.*, is_complete, (
        SELECT count(DISTINCT session_number) FROM cur_session AS s
        WHERE s.participant_master_id = j.participant_master_id AND s.journey_id = j.journey_id AND is_completed
    ) AS completed_sessions
    FROM facts_with_unit AS j JOIN journey_completion USING (participant_master_id, journey_id)
)
SELECT health_unit_key, journey_type, count(*) AS journeys,
    count(*) FILTER (journey_status = 'ACTIVE') AS active_journeys,
    count(*) FILTER (journey_status = 'INACTIVE') AS abandoned_journeys,
    count(*) FILTER (is_complete) AS complete_journeys,
    avg(last_session_number) AS mean_last_session, avg(completed_sessions) AS mean_completed_sessions
FROM journeys
GROUP BY ALL
