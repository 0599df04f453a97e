WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY document_name ORDER BY changed_at, event_id) AS position
    FROM (
        SELECT DISTINCT ON (document_name, changed_at, event_id) *
        FROM (SELECT *, 0 AS origin FROM stored_documents UNION ALL BY NAME SELECT *, 1 AS origin FROM logged_changes)
        WHERE collection = 'sessions' ORDER BY origin
    )
), counted AS (
    SELECT *, try_cast(json_data AS JSON) AS payload, try_cast(path_params AS JSON) AS parents,
        lower(trim(payload ->> '$.isCompleted', blanks)) IS NOT DISTINCT FROM 'true' AS is_completed,
        list_contains([lower(step ->> '$.done') FOR step IN json_extract(payload, '$.steps[*]')], 'true') AS has_step
    FROM changes JOIN settings ON true
    QUALIFY position > coalesce(max(position) FILTER (operation = 'DELETE') OVER (PARTITION BY document_name), 0)
), newest AS (
    SELECT *, min(changed_at) OVER own AS release_at, arg_min(operation, position) OVER own <> 'CREATE' AS release_is_proxy,
        min(changed_at) FILTER (is_completed OR has_step) OVER own AS started_at,
        CASE WHEN is_completed THEN min(changed_at) FILTER (is_completed) OVER own END AS completed_at
    FROM counted WINDOW own AS (PARTITION BY document_name) QUALIFY position = max(position) OVER own
)
SELECT document_name, json_value(parents, '$.userId') ->> '$' AS participant_master_id,
    coalesce(nullif(trim(json_value(parents, '$.journeyId') ->> '$', blanks), ''), 'UNK') AS journey_id,
    try_cast(regexp_extract(trim(payload ->> '$.sessionNumber', blanks), '^[+-]?[0-9]+$') AS BIGINT) AS session_number,
    release_at, release_is_proxy, release_at + INTERVAL 72 HOURS AS due_at, started_at, completed_at,
    CASE WHEN completed_at > due_at THEN 'LATE'
        WHEN completed_at IS NOT NULL THEN if(release_is_proxy, 'UNKNOWN', 'ON_TIME')
        WHEN due_at < TIMESTAMP '2026-05-17' THEN 'OVERDUE'
        WHEN started_at IS NOT NULL THEN 'IN_PROGRESS' ELSE 'NOT_STARTED' END AS timeliness_status
FROM newest
WHERE document_id IS NOT NULL AND trim(participant_master_id, blanks) <> ''
