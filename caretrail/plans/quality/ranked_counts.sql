SELECT * EXCLUDE (pct) FROM category_shares WHERE column_name IN ('health_unit_key', 'journey_status')
