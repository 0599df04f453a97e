-- What care_gap_alerts returns, once the stored documents are swapped for the merged ones.
WITH active AS (
    SELECT * FROM cur_journey WHERE journey_status = 'ACTIVE'
), cases (alert_type, document_name, participant_master_id, triggered_at) AS (
    SELECT 'PROLONGED_DELAY', document_name, participant_master_id, due_at + INTERVAL 7 DAYS
    FROM session_timeliness SEMI JOIN active USING (participant_master_id, journey_id)
    WHERE timeliness_status = 'OVERDUE'
    UNION ALL
    SELECT 'MISSED_FOLLOW_UP', document_name, participant_master_id, max(assessed_at) + INTERVAL 45 DAYS
    FROM score_change JOIN user_documents ON document_id = participant_master_id
        SEMI JOIN active USING (participant_master_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'PENDING_HELP', document_name, user_id, coalesce(created_at, changed_at) + INTERVAL 2 DAYS
    FROM current_messages WHERE collection = 'patient_feedback' AND type = 'help_request'
)
SELECT alert_type, document_name, participant_master_id, health_unit_key, triggered_at,
    as_of::DATE - triggered_at::DATE AS days_open
FROM cases JOIN cur_participant USING (participant_master_id) JOIN settings ON triggered_at < as_of
