-- The payload fields of the stored users.
WITH texts AS (
    SELECT
        document_name, document_id, try_cast(json_data AS JSON) AS payload,
        json_value(payload, '$.gender') ->> '$' AS gender_text,
        json_value(payload, '$.risk') ->> '$' AS risk_text,
        json_value(payload, '$.organization.id') ->> '$' AS org_id,
        json_value(payload, '$.organization.name') ->> '$' AS org_name,
        json_value(payload, '$.organization.city') ->> '$' AS city,
        payload ->> '$.createdAt._seconds' AS int_created,
        payload ->> '$.createdAt.seconds' AS int_created_plain,
        payload ->> '$.createdAt._nanoseconds' AS int_nanos,
        payload ->> '$.createdAt.nanos' AS int_nanos_plain,
        payload ->> '$.birthDate._seconds' AS int_born
    FROM user_documents
), integers AS (
    SELECT
        COLUMNS(lambda name: name NOT LIKE 'int_%'),
        try_cast(regexp_extract(trim(COLUMNS('^int_.*'), blanks), '^[+-]?[0-9]+$') AS BIGINT) AS "\0"
    FROM texts JOIN settings ON true
), precise AS (
    SELECT *,
        coalesce(int_created, int_created_plain)::HUGEINT * 1000000
        + coalesce(int_nanos, int_nanos_plain, 0) // 1000 AS micros
    FROM integers
)
SELECT
    document_name, document_id, payload, gender_text, risk_text, org_id, org_name, city,
    CASE WHEN int_created BETWEEN first_second AND last_second THEN make_timestamp(int_created * 1000000) END
        AS created_at,
    CASE WHEN micros BETWEEN first_second * 1000000 AND last_second * 1000000 + 999999
        THEN make_timestamp(micros::BIGINT) END AS created_at_precise,
    CASE WHEN int_born BETWEEN first_second AND last_second THEN make_timestamp(int_born * 1000000) END AS born_at,
    array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(trim(city, blanks), '\pL+|\PL+')], ''
    ) AS city_title
FROM precise
