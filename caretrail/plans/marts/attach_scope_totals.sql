SELECT
    scopes.*, coalesce(active_ubs_count, 0) AS active_ubs_count, coalesce(total_ubs_count, 0) AS total_ubs_count,
    active_ubs_percent
FROM (
    SELECT management_scope_type, management_scope_key, count(participant_master_id) AS participant_count
    FROM scope_members GROUP BY ALL
) AS scopes
NATURAL LEFT JOIN scope_active_units
