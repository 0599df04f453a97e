SELECT 'mart_metric_export' AS export_name, 'WRITTEN' AS status, NULL AS blocked_columns, count(*) AS rows_written
    FROM mart_metric_export
UNION ALL SELECT 'sessions_by_unit', 'WRITTEN', NULL, count(*) FROM sessions_by_unit
UNION ALL SELECT 'roster_masked', 'WRITTEN', NULL, count(*) FROM roster_masked
UNION ALL SELECT 'web_roster', 'REFUSED', 'patient_id', 0
UNION ALL SELECT 'participant_profiles', 'REFUSED', 'user_id', 0
UNION ALL SELECT 'flat_snapshot', 'REFUSED', 'email,user_id', 0
