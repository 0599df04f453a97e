SELECT 'cur_participant' AS table_name, 'CURATED' AS layer, count(*) AS row_count, 13::BIGINT AS column_count
    FROM cur_participant
UNION ALL SELECT 'cur_health_unit', 'CURATED', count(*), 4 FROM cur_health_unit
UNION ALL SELECT 'cur_journey', 'CURATED', count(*), 9 FROM cur_journey
UNION ALL SELECT 'cur_session', 'CURATED', count(*), 10 FROM cur_session
UNION ALL SELECT 'cur_score_v1', 'CURATED', count(*), 8 FROM cur_score_v1
UNION ALL SELECT 'cur_score_d2', 'CURATED', count(*), 8 FROM cur_score_d2
UNION ALL SELECT 'mart_unit_monitoring', 'MART', count(*), 32 FROM mart_unit_monitoring
UNION ALL SELECT 'mart_project_management', 'MART', count(*), 27 FROM mart_project_management
UNION ALL SELECT 'mart_metric_export', 'MART', count(*), 17 FROM mart_metric_export
