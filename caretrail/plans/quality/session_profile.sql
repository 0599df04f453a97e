SELECT * REPLACE (coalesce(completed_participants, 0) AS completed_participants)
FROM (
    SELECT journey_id, count(*) AS n_sessions, count(DISTINCT participant_master_id) AS n_participants,
        count(DISTINCT session_number) AS distinct_session_numbers
    FROM cur_session GROUP BY ALL
)
LEFT JOIN completed_session_profile USING (journey_id)
