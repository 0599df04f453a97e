-- Every element of a user's forms, with its date.
WITH forms AS (
    SELECT document_name, document_id, position - 1 AS form_index, form,
        try_cast(regexp_extract(trim(form ->> '$.date._seconds', blanks), '^[+-]?[0-9]+$') AS BIGINT) AS seconds
    FROM user_fields JOIN settings ON true,
        unnest(json_extract(payload, '$.forms[*]')) WITH ORDINALITY AS listed (form, position)
)
SELECT document_name, document_id, form_index, form,
    CASE WHEN seconds BETWEEN first_second AND last_second THEN make_timestamp(seconds * 1000000) END AS form_date
FROM forms JOIN settings ON true
