WITH curated AS (
    SELECT
        count(*) AS people,
        count(DISTINCT health_unit_key) AS units,
        units + count(DISTINCT health_unit_key) FILTER (journey_count > 0)
            + count(DISTINCT health_unit_key) FILTER (session_count > 0)
            + 2 * count(DISTINCT health_unit_key) FILTER (score_count > 0) AS unit_metrics,
        (SELECT count(*) FROM (SELECT DISTINCT ubs_city FROM participant_with_unit)) AS cities
    FROM participant_facts
), programme AS (SELECT participant_count AS overall FROM mart_project_management
    WHERE management_scope_type = 'GLOBAL'),
checks (check_name, observed, expected) AS (
    SELECT 'A1', count(*), (SELECT units FROM curated) FROM mart_unit_monitoring
    UNION ALL SELECT 'A2', count(*), 0 FROM mart_unit_monitoring
        WHERE greatest(baseline_completed_count_ubs, active_participants_ubs,
            abandoned_participants_count_ubs) > participant_count_ubs
    UNION ALL SELECT 'A3', count(*), 0 FROM mart_unit_monitoring
        WHERE phq9_score_avg_ubs NOT BETWEEN 0 AND 27 OR gad7_score_avg_ubs NOT BETWEEN 0 AND 21
    UNION ALL SELECT 'A4', count(*), (SELECT cities FROM curated) FROM mart_project_management
        WHERE management_scope_type = 'CITY'
    UNION ALL SELECT 'A5', overall, (SELECT people FROM curated) FROM programme
    UNION ALL SELECT 'A6', coalesce(sum(participant_count), 0)::BIGINT, (FROM programme)
        FROM mart_project_management WHERE management_scope_type = 'CITY'
    UNION ALL SELECT 'A7', count(*), 0 FROM mart_project_management
        WHERE greatest(active_in_journey_count, abandoned_participants_count) > participant_count
            OR least(*COLUMNS('_percent$')) < 0 OR greatest(*COLUMNS('_percent$')) > 100
    UNION ALL SELECT 'A8', count(*), (SELECT unit_metrics + cities + 6 FROM curated) FROM mart_metric_export
    UNION ALL SELECT 'A9', metric_value::BIGINT, (SELECT people FROM curated)
        FROM mart_metric_export WHERE metric_name = 'participant_count_global'
    UNION ALL SELECT 'A10', count(*), 4 FROM mart_metric_export WHERE metric_status = 'INDISPONIVEL'
)
SELECT *, observed = expected AS passed FROM checks
