SELECT
    health_unit_key, ubs_name, ubs_city, participant_count_ubs, baseline_completed_count_ubs, active_participants_ubs,
    coalesce(COLUMNS('^overdue_.*'), 0) AS "\0",
    abandoned_participants_count_ubs, completed_journeys_count_ubs,
    COLUMNS('^(phq9|gad7)_'), COLUMNS('^participant_quality_'), score_quality_warning_count
FROM unit_participants
NATURAL JOIN unit_baseline
NATURAL JOIN unit_active
NATURAL JOIN unit_abandoned
NATURAL JOIN unit_completed_journeys
NATURAL JOIN unit_score_bands
NATURAL LEFT JOIN unit_overdue
