WITH feedback AS (
    SELECT user_id, unnest(['TYPE', 'SOURCE']) AS dimension,
        unnest([type, nullif(lower(trim(json_value(payload, '$.source') ->> '$', blanks)), '')]) AS label,
        try_cast(regexp_extract(trim(payload ->> '$.rating', blanks), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
            AS DOUBLE) AS rating
    FROM current_messages JOIN settings ON true WHERE collection = 'patient_feedback'
)
SELECT dimension, coalesce(label, 'unknown') AS value, count(*) AS feedbacks, count(DISTINCT user_id) AS patients,
    count(*) FILTER (rating BETWEEN 1 AND 5) AS rated, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM feedback
GROUP BY ALL
