-- What mart_user_timeline returns, once the stored documents are swapped for the merged ones.
WITH happenings (participant_master_id, event_time, event_type, detail, value) AS (
    SELECT participant_master_id, event_time, event_type, detail, value
        FROM participant_timeline WHERE event_type <> 'FEEDBACK'
    UNION ALL SELECT user_id, created_at,
        CASE WHEN type = 'help_request' THEN 'HELP_REQUEST'
            WHEN lower(trim(payload ->> '$.source', blanks)) = 'chatbot' THEN 'CHATBOT' ELSE 'FEEDBACK' END, type, NULL
        FROM current_messages JOIN settings ON true WHERE collection = 'patient_feedback'
    UNION ALL SELECT participant_master_id, assessed_at, 'SCORE', instrument, score
        FROM item_instrument_scores WHERE instrument = 'IGI' AND assessment_number IS NOT NULL
    UNION ALL SELECT participant_master_id, assessed_at, 'SRAP', protocol_status, stage FROM srap_assessments
    UNION ALL SELECT participant_master_id, coalesce(first_response_at, task_date), 'DAILY_TASK', task_status, session_number
        FROM daily_task_adherence WHERE task_status <> 'PENDING'
    UNION ALL SELECT participant_master_id, due_at, 'SESSION_DELAY', journey_id, session_number
        FROM session_timeliness WHERE timeliness_status IN ('LATE', 'OVERDUE')
    UNION ALL SELECT participant_master_id, last_seen, 'ABANDONMENT', journey_id, NULL
        FROM engagement_alerts WHERE alert_type = 'ABANDONED'
)
SELECT participant_master_id, health_unit_key, if(event_type IN ('SCORE', 'SRAP'), 'CLINICAL', 'OPERATIONAL') AS track,
    row_number() OVER (
        PARTITION BY participant_master_id, track ORDER BY event_time, event_type, detail NULLS LAST, value NULLS LAST
    ) AS event_number,
    event_time, event_type, detail, value
FROM happenings JOIN cur_participant USING (participant_master_id)
WHERE event_time IS NOT NULL
