SELECT 'JOURNEY' AS fact, participant_master_id, journey_id, journey_status FROM cur_journey
UNION ALL BY NAME SELECT 'SESSION' AS fact, participant_master_id, journey_id, session_number, session_status
    FROM cur_session
UNION ALL BY NAME SELECT 'SCORE' AS fact, participant_master_id, score_type, score_value FROM cur_score_v1
