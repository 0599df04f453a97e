WITH listed (management_scope_type, management_scope_key, health_unit_key) AS (
    SELECT 'CITY', ubs_city, health_unit_key FROM cur_health_unit
    UNION SELECT 'GLOBAL', 'GLOBAL', health_unit_key FROM cur_health_unit
    UNION SELECT 'GLOBAL', 'GLOBAL', NULL
), active AS (SELECT DISTINCT health_unit_key AS active_key FROM facts_with_unit WHERE journey_status = 'ACTIVE')
SELECT
    management_scope_type, management_scope_key,
    count(active_key) AS active_ubs_count,
    count(health_unit_key) AS total_ubs_count,
    100 * active_ubs_count / nullif(total_ubs_count, 0) AS active_ubs_percent
FROM listed LEFT JOIN active ON active_key = health_unit_key
GROUP BY management_scope_type, management_scope_key
