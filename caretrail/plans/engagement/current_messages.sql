-- The newest state of each notification and piece of feedback.
WITH messages AS (
    SELECT collection, document_name, changed_at, try_cast(json_data AS JSON) AS payload,
        json_value(payload, if(collection = 'notifications', '$.userId', '$.patientId')) ->> '$' AS user_id,
        nullif(lower(trim(json_value(payload, '$.type') ->> '$', blanks)), '') AS type,
        try_cast(regexp_extract(trim(payload ->> '$.createdAt._seconds', blanks), '^[+-]?[0-9]+$') AS BIGINT) AS seconds
    FROM changelog_latest JOIN settings ON true
    WHERE collection IN ('notifications', 'patient_feedback')
)
SELECT messages.*, CASE WHEN seconds BETWEEN first_second AND last_second THEN make_timestamp(seconds * 1000000) END
    AS created_at
FROM messages JOIN settings ON true
