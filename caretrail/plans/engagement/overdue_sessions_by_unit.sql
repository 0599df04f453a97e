WITH open AS (
    SELECT participant_master_id, (epoch_us(as_of) - epoch_us(changed_at + INTERVAL 72 HOUR)) / 3600e6 AS hours
    FROM owned_sessions
    SEMI JOIN (FROM cur_journey WHERE journey_status = 'ACTIVE') USING (participant_master_id, journey_id)
        JOIN settings ON true
    WHERE NOT is_completed
)
SELECT health_unit_key, count(hours) AS open_sessions, count(*) FILTER (hours > 0) AS overdue_sessions,
    count(DISTINCT participant_master_id) FILTER (hours > 0) AS overdue_participants,
    avg(hours) FILTER (hours > 0) AS mean_hours_overdue
FROM cur_participant LEFT JOIN open USING (participant_master_id)
GROUP BY ALL
