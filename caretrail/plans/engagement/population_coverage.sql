WITH units AS (
    SELECT health_unit_key, ubs_city, count(participant_master_id) AS participants,
        max(target_population) FILTER (target_population > 0) AS target
    FROM cur_participant FULL JOIN unit_population USING (health_unit_key) LEFT JOIN unit_labels USING (health_unit_key)
    GROUP BY ALL
), scopes (scope, health_unit_key, ubs_city, participants, target_population) AS (
    SELECT 'UNIT', * FROM units
    UNION ALL
    SELECT 'CITY', NULL, ubs_city, coalesce(sum(participants) FILTER (target IS NOT NULL), 0)::BIGINT,
        sum(target)::BIGINT
    FROM units GROUP BY ubs_city
)
SELECT *, 100 * participants / target_population AS coverage_pct FROM scopes
