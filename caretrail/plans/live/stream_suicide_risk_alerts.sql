WITH forms AS (
    SELECT document_name, position - 1 AS form_index, changed_at AS first_seen_at, event_id,
        coalesce(nullif(trim(json_value(payload, '$.organization.id') ->> '$', blanks), ''), 'UNK_UHS')
            AS health_unit_key,
        [lower(trim(answer, blanks)) IS NOT DISTINCT FROM 'true'
            FOR answer IN form ->> ['$.srap.ideation', '$.srap.plan', '$.srap.means', '$.srap.recentAttempt']] AS items
    FROM (SELECT *, try_cast(json_data AS JSON) AS payload FROM logged_changes WHERE collection = 'users'
        AND operation <> 'DELETE')
        JOIN settings ON true, unnest(json_extract(payload, '$.forms[*]')) WITH ORDINALITY AS listed (form, position)
)
SELECT DISTINCT ON (document_name, form_index) * EXCLUDE (event_id, items),
    items[1] AS ideation, items[2] AS plan, items[3] AS means, items[4] AS recent_attempt
FROM forms
WHERE true IN items
ORDER BY first_seen_at, event_id
