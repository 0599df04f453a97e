WITH people AS (
    SELECT test_invalid_flag_wide AS flagged, coalesce(phq_score, gad_score) AS score,
        health_unit_key IN (SELECT health_unit_key FROM cur_health_unit) AS known
    FROM filter_cohort_cutoff
    JOIN flag_suspect_records ON document_id = participant_master_id
    LEFT JOIN current_scores ON participant_id = participant_master_id
), steps (step_number, step, if_flagged, if_known, sign) AS (VALUES
    (1, 'post_cutoff', NULL, NULL, 1),
    (2, 'flagged', true, NULL, -1),
    (3, 'valid', false, NULL, 0),
    (4, 'valid_unknown_unit', false, false, -1),
    (5, 'valid_known_unit', false, true, -1),
    (6, 'flagged_known_unit', true, true, 0),
    (7, 'displayed', NULL, true, 0)
), counts AS (
    SELECT step_number, step, sign, count(flagged) AS n, count(score) AS with_score
    FROM steps LEFT JOIN people ON flagged = coalesce(if_flagged, flagged) AND known = coalesce(if_known, known)
    GROUP BY ALL
)
SELECT step_number::BIGINT AS step_number, step, n, with_score FROM counts
UNION ALL SELECT 8, 'residual', sum(sign * n)::BIGINT, sum(sign * with_score)::BIGINT FROM counts
