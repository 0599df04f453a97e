SELECT
    if(grouping(ubs_name) = 1, 'TOTAL', 'UNIT') AS scope, ubs_name, count(*) AS participants,
    count(*) FILTER (phq_score > 9) AS phq_cases, 100 * phq_cases / nullif(participants, 0) AS phq_pct,
    count(*) FILTER (gad_score > 9) AS gad_cases, 100 * gad_cases / nullif(participants, 0) AS gad_pct
FROM participant_profiles
GROUP BY ROLLUP (ubs_name)
