-- Each participant once per city of their unit and once overall, with the unit rows that put them there.
-- The last row has no participant; it keeps the overall scope when there is none.
SELECT 'CITY' AS management_scope_type, ubs_city AS management_scope_key, participant_master_id,
    count(*) AS rows_in_scope
FROM participant_with_unit GROUP BY ALL
UNION ALL SELECT 'GLOBAL', 'GLOBAL', participant_master_id, count(*) FROM participant_with_unit GROUP BY ALL
UNION ALL SELECT 'GLOBAL', 'GLOBAL', NULL, NULL
