WITH arrived AS (
    SELECT collection || '_raw_latest' AS table_name, * FROM stored_documents
    UNION ALL BY NAME SELECT collection || '_raw_changelog' AS table_name, * FROM logged_changes
), names AS (
    SELECT unnest([
        'users_raw_latest', 'journeys_raw_latest', 'sessions_raw_latest', 'users_raw_changelog',
        'journeys_raw_changelog',
        'sessions_raw_changelog', 'notifications_raw_changelog', 'patient_feedback_raw_changelog'
    ]) AS table_name
)
SELECT
    table_name,
    count(document_name) AS row_count,
    count(DISTINCT document_name) AS documents,
    row_count - count(DISTINCT (document_name, event_id)) FILTER (document_name IS NOT NULL) AS repeated_rows,
    count(document_name) FILTER (coalesce(trim(document_id, blanks), '') = '') AS blank_ids,
    count(document_name) FILTER (path_params IS NULL) AS null_path_params,
    count(*) FILTER (operation <> 'DELETE' AND json_type(try_cast(json_data AS JSON)) IS DISTINCT FROM 'OBJECT')
        AS unreadable_payloads,
    min(changed_at) AS first_change,
    max(changed_at) AS last_change
FROM names LEFT JOIN arrived USING (table_name) JOIN settings ON true
GROUP BY table_name
