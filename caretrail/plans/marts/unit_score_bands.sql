WITH scores AS (
    SELECT health_unit_key, score_quality_flag,
        CASE WHEN (score_source, score_type) = ('FORM_INITIAL', 'PHQ') THEN score_value END AS phq,
        CASE WHEN (score_source, score_type) = ('FORM_INITIAL', 'GAD') THEN score_value END AS gad
    FROM participant_with_unit LEFT JOIN cur_score_v1 USING (participant_master_id)
)
SELECT
    health_unit_key,
    avg(phq) AS phq9_score_avg_ubs,
    avg(gad) AS gad7_score_avg_ubs,
    count(*) FILTER (phq BETWEEN 0 AND 4) AS phq9_minimo_count,
    count(*) FILTER (phq BETWEEN 5 AND 9) AS phq9_leve_count,
    count(*) FILTER (phq BETWEEN 10 AND 14) AS phq9_moderado_count,
    count(*) FILTER (phq BETWEEN 15 AND 19) AS phq9_mod_severo_count,
    count(*) FILTER (phq >= 20) AS phq9_severo_count,
    count(*) FILTER (gad BETWEEN 0 AND 4) AS gad7_minimo_count,
    count(*) FILTER (gad BETWEEN 5 AND 9) AS gad7_leve_count,
    count(*) FILTER (gad BETWEEN 10 AND 14) AS gad7_moderado_count,
    count(*) FILTER (gad >= 15) AS gad7_severo_count,
    count(*) FILTER (score_quality_flag <> 'OK') AS score_quality_warning_count
FROM scores
GROUP BY ALL
