WITH overdue AS (
    SELECT management_scope_type AS kind, management_scope_key AS key, count(DISTINCT session_document_id) AS sessions
    FROM scope_members JOIN cur_session USING (participant_master_id)
    WHERE session_status = 'OVERDUE' GROUP BY ALL
)
SELECT
    management_scope_type, management_scope_key,
    count(participant_master_id) AS participant_count,
    participant_count AS web_initiated_count,
    count(*) FILTER (has_baseline) AS baseline_completed_count,
    count(*) FILTER (has_form_score) AS eligible_count_proxy,
    baseline_completed_count AS app_download_count_proxy,
    count(*) FILTER (active) AS active_in_journey_count,
    count(*) FILTER (abandoned) AS abandoned_participants_count,
    count(*) FILTER (quality_ok) AS data_quality_ok_count,
    100 * data_quality_ok_count / nullif(participant_count, 0) AS data_quality_ok_percent,
    eligible_count_proxy AS participants_with_score_count,
    100 * eligible_count_proxy / nullif(participant_count, 0) AS participants_with_score_percent,
    coalesce(max(sessions), 0) AS overdue_sessions_count
FROM scope_members
LEFT JOIN participant_facts USING (participant_master_id)
LEFT JOIN overdue ON kind = management_scope_type AND key IS NOT DISTINCT FROM management_scope_key
GROUP BY management_scope_type, management_scope_key
