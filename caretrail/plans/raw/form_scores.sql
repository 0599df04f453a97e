-- Per form with a list of scores and per instrument, the score of the first entry of that type.
WITH entries AS (
    SELECT document_name, document_id, form_index, form_date, instrument,
        list_filter(json_extract(form, '$.scores[*]'), lambda entry: (entry ->> '$.type') = instrument)[1] AS entry
    FROM user_forms, (VALUES ('PHQ'), ('GAD')) AS instruments (instrument)
    WHERE json_type(form, '$.scores') = 'ARRAY'
), numbers AS (
    SELECT entries.* EXCLUDE (entry),
        try_cast(regexp_extract(trim(entry ->> '$.score', blanks), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            AS score
    FROM entries JOIN settings ON true
)
SELECT * REPLACE (CASE WHEN isfinite(score) THEN score END AS score) FROM numbers
