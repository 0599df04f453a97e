WITH events (participant_master_id, track, event_time, event_type, detail, value) AS (
    SELECT participant_master_id, 'CLINICAL', assessed_at, 'SCORE', instrument, score FROM score_change
    UNION ALL SELECT participant_master_id, 'OPERATIONAL', created_at, 'SIGNUP', NULL, NULL FROM cur_participant
    UNION ALL SELECT participant_master_id, 'OPERATIONAL', completed_at, 'SESSION_COMPLETED', journey_id, session_number
        FROM session_event_times
    UNION ALL SELECT user_id, 'OPERATIONAL', created_at, if(collection = 'notifications', 'NOTIFICATION', 'FEEDBACK'),
        type, NULL
        FROM current_messages
)
SELECT participant_master_id, track,
    row_number() OVER (
        PARTITION BY participant_master_id, track ORDER BY event_time, event_type, detail NULLS LAST, value NULLS LAST
    ) AS event_number,
    event_time, event_type, detail, value
FROM events SEMI JOIN cur_participant USING (participant_master_id)
WHERE event_time IS NOT NULL
