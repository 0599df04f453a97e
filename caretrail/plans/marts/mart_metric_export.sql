WITH units AS (
    SELECT * FROM stitch_unit_metrics NATURAL JOIN (
        SELECT health_unit_key, count(*) FILTER (active) AS active,
            sum(journey_count) AS journeys, sum(session_count) AS sessions, sum(score_count) AS scores
        FROM participant_facts GROUP BY ALL
    )
), metrics (scope_level, health_unit_key, ubs_name, ubs_city, metric_name, metric_value, metric_unit) AS (
    SELECT 'UBS', health_unit_key, ubs_name, ubs_city, name, value, unit
    FROM units, LATERAL (VALUES
        ('participant_count_ubs', participant_count_ubs::DOUBLE, 'COUNT', true),
        ('active_participants_ubs', active, 'COUNT', journeys > 0),
        ('overdue_sessions_ubs', overdue_sessions_count_ubs, 'COUNT', sessions > 0),
        ('phq9_score_avg_ubs', phq9_score_avg_ubs, 'AVG', scores > 0),
        ('gad7_score_avg_ubs', gad7_score_avg_ubs, 'AVG', scores > 0)
    ) AS listed (name, value, unit, applies)
    WHERE applies
    UNION ALL
    SELECT management_scope_type, NULL, NULL, management_scope_key,
        'participant_count_' || lower(management_scope_type), participant_count, 'COUNT'
    FROM scope_funnel
    UNION ALL
    SELECT 'GLOBAL', NULL, NULL, 'GLOBAL', 'data_quality_ok_percent_global', data_quality_ok_percent, 'PERCENT'
    FROM scope_funnel WHERE management_scope_type = 'GLOBAL'
    UNION ALL
    SELECT 'GLOBAL', NULL, NULL, 'GLOBAL',
        unnest(['igi_distribution', 'notifications', 'chatbot', 'help_request']) || '_global', NULL, 'NA'
)
SELECT
    period_start_date, period_end_date, scope_level, health_unit_key, ubs_name, ubs_city, 'ALL' AS journey_type,
    metric_name, metric_value,
    if(metric_unit = 'PERCENT', 100::BIGINT, NULL) AS metric_denominator,
    if(metric_unit = 'PERCENT', metric_value, NULL) AS metric_rate_percent,
    metric_unit,
    if(metric_unit = 'NA', 'INDISPONIVEL', 'OBSERVAVEL') AS metric_status,
    'curated_v1' AS source_layer, 'fase3.2' AS source_phase, inherited_limits_note, snapshot_timestamp
FROM metrics JOIN reporting_period ON true
