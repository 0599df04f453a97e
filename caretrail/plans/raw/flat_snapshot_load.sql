WITH texts AS (
    SELECT *, try_cast(json_data_user AS JSON) AS payload,
        trim(json_value(payload, '$.organization.city') ->> '$', blanks) AS city,
        try_cast(regexp_extract(trim(payload ->> '$.birthDate._seconds', blanks), '^[+-]?[0-9]+$') AS BIGINT)
            AS seconds,
        CASE WHEN seconds BETWEEN first_second AND last_second THEN make_timestamp(seconds * 1000000) END AS born_at,
        json_extract(payload, '$.forms[0].scores[*]') AS scores,
        list_filter(scores, lambda entry: (entry ->> '$.type') = 'PHQ')[1] ->> '$.score' AS text_phq,
        list_filter(scores, lambda entry: (entry ->> '$.type') = 'GAD')[1] ->> '$.score' AS text_gad,
        session_number AS text_number
    FROM flat_snapshot JOIN settings ON true
), numbers AS (
    SELECT *,
        try_cast(regexp_extract(trim(COLUMNS('^text_(.*)'), blanks), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
            AS DOUBLE) AS "\1"
    FROM texts
)
SELECT
    user_id, journey_id,
    CASE WHEN number = floor(number) THEN try_cast(trim(text_number, blanks) AS BIGINT) END AS session_number,
    CASE lower(trim(is_completed, blanks)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_completed,
    completed_date,
    upper(trim(json_value(payload, '$.organization.name') ->> '$', blanks)) AS ubs_name,
    array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(city, '\pL+|\PL+')], '') AS ubs_city,
    json_value(payload, '$.gender') ->> '$' AS gender,
    CASE WHEN isfinite(phq) THEN phq END AS phq_score,
    CASE WHEN isfinite(gad) THEN gad END AS gad_score,
    year(as_of) - year(born_at) - (strftime(as_of, '%m%d') < strftime(born_at, '%m%d'))::INT AS age
FROM numbers
WHERE ubs_city NOT IN ('', 'Fake City', 'N/A')
