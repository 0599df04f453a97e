WITH users AS (SELECT *, json_extract(payload, '$.baseline[0].answers[*]') AS answers FROM user_fields),
screening AS (
    SELECT document_name, max(score) FILTER (instrument = 'PHQ') AS phq_score,
        max(score) FILTER (instrument = 'GAD') AS gad_score
    FROM form_scores WHERE form_index = 0 GROUP BY ALL
)
SELECT
    document_id, phq_score, gad_score,
    json_value(list_filter(answers, lambda a: (a ->> '$.variable') = 'ms4')[1], '$.value') ->> '$' AS ms4,
    json_value(list_filter(answers, lambda a: (a ->> '$.variable') = 'psychtr')[1], '$.value') ->> '$' AS psychtr,
    json_value(list_filter(answers, lambda a: (a ->> '$.variable') = 'psychhosp')[1], '$.value') ->> '$' AS psychhosp
FROM users LEFT JOIN screening USING (document_name)
