SELECT
    participant_master_id, journey_id, health_unit_key,
    max(last_session_number) AS expected_last_session_number,
    max(CASE is_completed WHEN true THEN session_number WHEN false THEN 0 END) AS max_completed_session_number,
    coalesce(expected_last_session_number BETWEEN 1 AND max_completed_session_number, false) AS is_complete
FROM cur_journey
JOIN cur_participant USING (participant_master_id)
LEFT JOIN cur_session USING (participant_master_id, journey_id)
GROUP BY participant_master_id, journey_id, health_unit_key
