SELECT * FROM entity_counts UNPIVOT (n FOR measure IN (COLUMNS(*)))
UNION ALL FROM raw_vs_curated
UNION ALL FROM journey_coverage
UNION ALL FROM score_coverage
UNION ALL SELECT 'sessions_without_journey', * FROM orphan_sessions
