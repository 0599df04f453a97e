WITH versions AS (
    SELECT *, true AS is_stored FROM stored_documents
    UNION ALL BY NAME
    SELECT logged_changes.*, false AS is_stored
    FROM logged_changes JOIN settings ON true
    WHERE collection IN ('users', 'journeys', 'sessions') AND changed_at < changes_before
)
SELECT collection, document_name, document_id, changed_at, event_id, operation, json_data, path_params,
    CASE WHEN is_stored THEN 'KEPT' WHEN bool_or(is_stored) OVER document THEN 'UPDATED'
        ELSE 'INSERTED' END AS merge_action
FROM versions
WINDOW document AS (PARTITION BY collection, document_name)
QUALIFY row_number() OVER (document ORDER BY changed_at DESC, event_id DESC, is_stored DESC) = 1
    AND operation <> 'DELETE'
