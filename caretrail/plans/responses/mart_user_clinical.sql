WITH assessments AS (
    SELECT participant_master_id, instrument, assessment_number, assessed_at, score FROM score_change
    UNION ALL
    SELECT participant_master_id, instrument, assessment_number, assessed_at, score FROM item_instrument_scores
    WHERE instrument = 'IGI' AND assessment_number IS NOT NULL
), series AS (
    SELECT participant_master_id, max(assessed_at) AS last_assessed_at,
        list(score ORDER BY assessment_number) FILTER (instrument = 'PHQ') AS phq,
        list(score ORDER BY assessment_number) FILTER (instrument = 'GAD') AS gad,
        list(score ORDER BY assessment_number) FILTER (instrument = 'IGI') AS igi
    FROM assessments GROUP BY participant_master_id
), protocols AS (
    SELECT document_id AS participant_master_id,
        bool_or(list_contains([lower(trim(answer, blanks))
            FOR answer IN form ->> ['$.srap.ideation', '$.srap.plan', '$.srap.means', '$.srap.recentAttempt']], 'true'))
            AS srap_priority
    FROM user_documents JOIN settings ON true,
        unnest(json_extract(try_cast(json_data AS JSON), '$.forms[*]')) AS listed (form)
    WHERE json_type(form, '$.srap') = 'OBJECT'
    GROUP BY document_id
)
SELECT participant_master_id, health_unit_key, eligibility_status,
    coalesce(len(phq), 0) AS phq_assessments, phq[1] AS phq_baseline, phq[-1] AS phq_latest,
    CASE WHEN len(phq) > 1 THEN phq[-1] - phq[1] END AS phq_change,
    CASE WHEN phq[-1] <= 4 THEN 'Sem depressão' WHEN phq[-1] <= 9 THEN 'Leve' WHEN phq[-1] <= 14 THEN 'Moderada'
        WHEN phq[-1] <= 19 THEN 'Moderadamente grave' WHEN phq[-1] > 19 THEN 'Grave' ELSE 'N/D' END AS phq_nivel,
    coalesce(len(gad), 0) AS gad_assessments, gad[1] AS gad_baseline, gad[-1] AS gad_latest,
    CASE WHEN len(gad) > 1 THEN gad[-1] - gad[1] END AS gad_change,
    CASE WHEN gad[-1] <= 4 THEN 'Mínima' WHEN gad[-1] <= 9 THEN 'Leve' WHEN gad[-1] <= 14 THEN 'Moderada'
        WHEN gad[-1] > 14 THEN 'Grave' ELSE 'N/D' END AS gad_nivel,
    coalesce(len(igi), 0) AS igi_assessments, igi[1] AS igi_baseline, igi[-1] AS igi_latest,
    CASE WHEN len(igi) > 1 THEN igi[-1] - igi[1] END AS igi_change,
    CASE WHEN igi[-1] <= 7 THEN 'Sem insônia' WHEN igi[-1] <= 14 THEN 'Leve' WHEN igi[-1] <= 21 THEN 'Moderada'
        WHEN igi[-1] > 21 THEN 'Grave' ELSE 'N/D' END AS igi_nivel,
    last_assessed_at, srap_priority
FROM cur_participant JOIN eligibility_allocation USING (participant_master_id)
    LEFT JOIN series USING (participant_master_id) LEFT JOIN protocols USING (participant_master_id)
