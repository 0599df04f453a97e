SELECT journey_id, max(session_number) AS max_completed_number, avg(session_number) AS avg_completed_number,
    count(DISTINCT participant_master_id) AS completed_participants
FROM cur_session
WHERE is_completed
GROUP BY ALL
