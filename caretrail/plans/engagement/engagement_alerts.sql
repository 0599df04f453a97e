SELECT document_name, participant_master_id, document_id AS journey_id, health_unit_key,
    if(journey_status = 'INACTIVE', 'ABANDONED', 'INACTIVITY') AS alert_type,
    coalesce(last_access, changed_at) AS last_seen, as_of::DATE - last_seen::DATE AS idle_days
FROM coded_journeys JOIN cur_participant ON participant_master_id = owner JOIN settings ON true
WHERE document_id IS NOT NULL AND NOT is_finished
    AND (journey_status = 'INACTIVE' OR (journey_status = 'ACTIVE' AND idle_days > 7))
