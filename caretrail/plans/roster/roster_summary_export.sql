SELECT * FROM roster_summary
