WITH documents AS (
    SELECT *, [coalesce(lower(step ->> '$.done') = 'true', false) FOR step IN json_extract(payload, '$.steps[*]')]
        AS steps
    FROM owned_sessions SEMI JOIN cur_participant USING (participant_master_id)
    WHERE session_number IS NOT NULL
), listed AS (
    SELECT *, NOT is_completed AND list_position(steps, false) = step_number AS stopped
    FROM documents, unnest(steps) WITH ORDINALITY AS numbered (is_done, step_number)
)
SELECT journey_id, session_number, step_number, count(*) AS sessions, count(*) FILTER (is_done) AS done,
    count(*) FILTER (stopped) AS stopped_here, count(DISTINCT owner) FILTER (stopped) AS stopped_participants,
    100 * stopped_here / sessions AS stop_pct
FROM listed
GROUP BY journey_id, session_number, step_number
