SELECT
    period_start_date, period_end_date, stitch_unit_metrics.*,
    false AS igi_observavel, false AS notifications_observavel, false AS chatbot_observavel,
    false AS help_request_observavel,
    inherited_limits_note, snapshot_timestamp
FROM stitch_unit_metrics JOIN reporting_period ON true
