WITH people AS (SELECT *, participant_master_id AS id FROM cur_participant JOIN settings ON true)
SELECT
    participant_master_id, health_unit_key, record_quality_flag = 'OK' AS quality_ok,
    (SELECT count(*) FROM cur_journey WHERE participant_master_id = id) AS journey_count,
    (SELECT count(*) FROM cur_session WHERE participant_master_id = id) AS session_count,
    (SELECT count(*) FROM cur_score_v1 WHERE participant_master_id = id) AS score_count,
    EXISTS (FROM cur_session WHERE participant_master_id = id AND session_number >= 1) AS has_baseline,
    EXISTS (FROM cur_score_v1 WHERE participant_master_id = id AND score_source = 'FORM_INITIAL') AS has_form_score,
    EXISTS (FROM cur_journey WHERE participant_master_id = id AND journey_status = 'ACTIVE') AS active,
    EXISTS (
        FROM cur_journey WHERE participant_master_id = id AND journey_status = 'ACTIVE'
            AND coalesce(as_of::DATE - journey_updated_at::DATE, 0) <= 7
    ) AS active_last_week,
    EXISTS (FROM cur_journey WHERE participant_master_id = id AND journey_status = 'INACTIVE') AS abandoned,
    (SELECT count(*) FROM journey_completion WHERE participant_master_id = id AND is_complete) AS completed_journeys,
    (SELECT min(journey_updated_at) FROM cur_journey WHERE participant_master_id = id) AS first_access
FROM people
