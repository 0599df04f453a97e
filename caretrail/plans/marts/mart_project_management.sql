SELECT
    period_start_date, period_end_date, f.management_scope_type, f.management_scope_key,
    f.participant_count, web_initiated_count, baseline_completed_count, eligible_count_proxy, app_download_count_proxy,
    active_in_journey_count, overdue_sessions_count, abandoned_participants_count,
    COLUMNS('_ubs_'), COLUMNS('^data_quality_'), COLUMNS('^participants_with_score_'),
    weighted_mean_days AS avg_days_web_to_app_proxy, true AS time_metric_is_proxy,
    false AS notifications_observavel, false AS chatbot_observavel, false AS help_request_observavel,
    false AS igi_observavel,
    inherited_limits_note, snapshot_timestamp
FROM scope_funnel AS f
JOIN attach_scope_totals AS u
    ON u.management_scope_type = f.management_scope_type
        AND u.management_scope_key IS NOT DISTINCT FROM f.management_scope_key
JOIN scope_days_to_app AS d
    ON d.management_scope_type = f.management_scope_type
        AND d.management_scope_key IS NOT DISTINCT FROM f.management_scope_key
JOIN reporting_period ON true
