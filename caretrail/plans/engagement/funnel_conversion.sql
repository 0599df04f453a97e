WITH reached AS (
    SELECT health_unit_key,
        list_position([true, has_form_score, eligibility_status = 'ELIGIBLE', has_baseline, active_last_week, false],
            false) - 1 AS depth
    FROM participant_facts JOIN eligibility_allocation USING (participant_master_id)
), scoped (scope, health_unit_key, depth) AS (
    SELECT 'UNIT', * FROM reached UNION ALL SELECT 'GLOBAL', NULL, depth FROM reached UNION ALL SELECT 'GLOBAL', NULL, 0
), counts AS (
    SELECT scope, health_unit_key, stage_number, stage, count(*) FILTER (depth >= stage_number) AS participants
    FROM scoped, unnest(['INITIATED', 'SCREENED', 'ELIGIBLE', 'BASELINE', 'ACTIVE']) WITH ORDINALITY
        AS stages (stage, stage_number)
    GROUP BY ALL
)
SELECT *,
    100 * participants / nullif(lag(participants) OVER funnel, 0) AS conversion_pct,
    100 * participants / nullif(first_value(participants) OVER funnel, 0) AS overall_pct
FROM counts
WINDOW funnel AS (PARTITION BY scope, health_unit_key ORDER BY stage_number)
