SELECT * FROM unit_summary
