WITH banded AS (
    SELECT *, 1 + (score > 4)::INT + (score > 9)::INT + (score > 14)::INT + (instrument = 'PHQ' AND score > 19)::INT
        AS level
    FROM score_change
), moves AS (
    SELECT participant_master_id, instrument,
        arg_min(level, assessment_number) AS first_level, arg_max(level, assessment_number) AS last_level,
        arg_max(change_from_baseline, assessment_number) AS change
    FROM banded GROUP BY ALL HAVING count(*) > 1
), labels (instrument, bands) AS (VALUES
    ('PHQ', ['Sem depressão', 'Leve', 'Moderada', 'Moderadamente grave', 'Grave']),
    ('GAD', ['Mínima', 'Leve', 'Moderada', 'Grave'])
)
SELECT health_unit_key, instrument, bands[first_level] AS baseline_band, bands[last_level] AS latest_band,
    count(*) AS participants, avg(change) AS mean_change,
    ['BETTER', 'SAME', 'WORSE'][2 + sign(last_level - first_level)] AS direction
FROM moves JOIN labels USING (instrument) JOIN cur_participant USING (participant_master_id)
GROUP BY ALL
