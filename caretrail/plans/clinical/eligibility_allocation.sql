WITH screened AS (
    SELECT participant_master_id, max(score_reference_date) AS screened_at,
        max(score_value) FILTER (score_type = 'PHQ') AS phq_score,
        max(score_value) FILTER (score_type = 'GAD') AS gad_score
    FROM cur_participant LEFT JOIN (FROM cur_score_v1 WHERE score_source = 'FORM_INITIAL') USING (participant_master_id)
    GROUP BY ALL
), decided AS (
    SELECT DISTINCT ON (participant_master_id) screened.*, rule_version,
        CASE WHEN phq_score IS NULL AND gad_score IS NULL THEN 'NO_SCORE' WHEN rule_version IS NULL THEN 'NO_RULE'
            WHEN phq_score >= phq_cutoff AND gad_score >= gad_cutoff THEN 'PHQ_AND_GAD'
            WHEN phq_score >= phq_cutoff THEN 'PHQ' WHEN gad_score >= gad_cutoff THEN 'GAD'
                ELSE 'BELOW_CUTOFF' END AS reason
    FROM screened LEFT JOIN cfg_eligibility_rules ON epoch_us(valid_from) <= epoch_us(screened_at)
    ORDER BY valid_from DESC, rule_version DESC
)
SELECT * EXCLUDE (reason),
    CASE WHEN reason LIKE 'NO%' THEN 'UNDECIDED' WHEN reason = 'BELOW_CUTOFF' THEN 'NOT_ELIGIBLE'
        ELSE 'ELIGIBLE' END AS eligibility_status,
    reason AS eligibility_reason,
    MAP {'PHQ_AND_GAD': 'BOTH', 'PHQ': 'DEPRESSION', 'GAD': 'ANXIETY'}[reason] AS journey_type
FROM decided
