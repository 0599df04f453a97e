SELECT participant_master_id, form_index, rule_id, health_unit_key, instrument, assessed_at, score,
    CASE compared_with WHEN 'BASELINE' THEN change_from_baseline
        WHEN 'PREVIOUS' THEN change_from_previous END AS increase,
    alert_priority
FROM score_change JOIN cur_participant USING (participant_master_id) JOIN cfg_worsening_rules USING (instrument)
WHERE assessment_number > 1 AND is_active AND increase >= min_increase
