SELECT
    health_unit_key,
    count(DISTINCT session_document_id) FILTER (session_status = 'OVERDUE') AS overdue_sessions_count_ubs,
    count(DISTINCT participant_master_id) FILTER (session_status = 'OVERDUE') AS overdue_participants_count_ubs
FROM cur_session JOIN cur_participant USING (participant_master_id)
GROUP BY ALL
