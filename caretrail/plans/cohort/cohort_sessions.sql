SELECT
    participant_master_id AS user_id, health_unit_key, session_number, is_completed, NULL::VARCHAR AS completed_date,
    ubs_name, ubs_city, gender, phq_score, gad_score, created_at, epoch(created_at)::BIGINT AS created_at_seconds,
    is_test_record
FROM filter_cohort_cutoff
LEFT JOIN cur_session USING (participant_master_id)
LEFT JOIN cur_health_unit USING (health_unit_key)
LEFT JOIN current_scores ON participant_id = participant_master_id
