WITH changes AS (
    SELECT DISTINCT ON (document_name, changed_at, event_id) *, try_cast(json_data AS JSON) AS payload
    FROM (
        SELECT *, true AS is_stored FROM user_documents
        UNION ALL BY NAME SELECT *, false AS is_stored FROM logged_changes WHERE collection = 'users'
    ) JOIN settings ON true
    ORDER BY is_stored DESC
), states AS (
    SELECT document_name, changed_at, event_id,
        if(operation = 'DELETE', [], [
            coalesce(nullif(trim(json_value(payload, '$.organization.id') ->> '$', blanks), ''), 'UNK_UHS'),
            coalesce(level, 'NAO_CLASSIFICADO')
        ]) AS state
    FROM changes LEFT JOIN risk_levels ON spelling = upper(trim(payload ->> '$.risk', blanks))
), runs AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY document_name ORDER BY changed_at, event_id)
), ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY document_name ORDER BY changed_at, event_id) AS valid_to FROM runs
)
SELECT document_name, row_number() OVER (PARTITION BY document_name ORDER BY changed_at, event_id) AS version_number,
    state[1] AS health_unit_key, state[2] AS risk, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended
WHERE state <> []
