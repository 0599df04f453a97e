-- What mart_alerts returns besides its id, once the stored documents are swapped for the merged ones.
WITH changes AS (
    SELECT DISTINCT ON (document_name, changed_at, event_id) *
    FROM (SELECT *, 0 AS origin FROM stored_documents UNION ALL BY NAME SELECT *, 1 AS origin FROM logged_changes)
    WHERE collection = 'users' ORDER BY origin
), owners AS (
    SELECT document_name, document_id AS participant_master_id FROM user_documents
), alerts AS (
    SELECT 'SUICIDE_RISK' AS alert_domain, 'SRAP' AS alert_type, participant_master_id, document_name,
        position - 1 AS form_index, 'HIGH' AS alert_priority, min(changed_at) AS event_at
    FROM changes JOIN owners USING (document_name) JOIN settings ON true,
        unnest(json_extract(try_cast(json_data AS JSON), '$.forms[*]')) WITH ORDINALITY AS listed (form, position)
    WHERE operation <> 'DELETE' AND list_contains([lower(trim(answer, blanks))
        FOR answer IN form ->> ['$.srap.ideation', '$.srap.plan', '$.srap.means', '$.srap.recentAttempt']], 'true')
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'WORSENING' AS alert_domain, 'SCORE_RISE' AS alert_type, participant_master_id, document_name, form_index,
        instrument, rule_id, alert_priority, assessed_at AS event_at
    FROM worsening_alerts JOIN owners USING (participant_master_id)
    UNION ALL BY NAME
    SELECT 'WORSENING' AS alert_domain, 'BAND_RISE' AS alert_type, participant_master_id, document_name, form_index,
        instrument, assessed_at AS event_at,
        (score > 4)::INT + (score > 9)::INT + (score > 14)::INT + (instrument = 'PHQ' AND score > 19)::INT AS level
    FROM score_change JOIN owners USING (participant_master_id)
    QUALIFY level > lag(level) OVER (PARTITION BY participant_master_id, instrument ORDER BY assessment_number)
    UNION ALL BY NAME
    SELECT 'ENGAGEMENT' AS alert_domain, alert_type, participant_master_id, document_name, last_seen AS event_at
    FROM engagement_alerts
    UNION ALL BY NAME
    SELECT 'ENGAGEMENT' AS alert_domain, alert_type, participant_master_id, document_name, triggered_at AS event_at
    FROM care_gaps
)
SELECT alert_domain, alert_type, participant_master_id, health_unit_key, document_name, form_index, instrument,
    rule_id, alert_priority, event_at
FROM alerts JOIN cur_participant USING (participant_master_id)
