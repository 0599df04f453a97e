SELECT
    participant_master_id, instrument, form_index, row_number() OVER series AS assessment_number,
    form_date AS assessed_at, score,
    score - first_value(score) OVER series AS change_from_baseline,
    score - lag(score) OVER series AS change_from_previous,
    form_date::DATE - lag(form_date::DATE) OVER series AS days_since_previous
FROM form_scores JOIN cur_participant ON participant_master_id = document_id
WHERE form_date IS NOT NULL AND score IS NOT NULL
WINDOW series AS (PARTITION BY participant_master_id, instrument ORDER BY form_date, form_index)
