-- The participants of the case-mix comparison, with its outcome and predictors.
SELECT
    participant_master_id, health_unit_key,
    arg_min(score, assessment_number) AS starting_score,
    max(assessed_at)::DATE - min(assessed_at)::DATE AS days,
    arg_max(change_from_baseline, assessment_number) AS change
FROM score_change JOIN cur_participant USING (participant_master_id)
WHERE instrument = 'PHQ'
GROUP BY participant_master_id, health_unit_key
HAVING count(*) > 1 AND starting_score BETWEEN 0 AND 27 AND arg_max(score, assessment_number) BETWEEN 0 AND 27
