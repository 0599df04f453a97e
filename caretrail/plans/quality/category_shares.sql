WITH pairs (column_name, value) AS (
    SELECT unnest(['id_reconciliation_status', 'record_quality_flag', 'gender', 'risk', 'health_unit_key']),
        unnest([id_reconciliation_status, record_quality_flag, gender, risk, health_unit_key])
    FROM cur_participant
    UNION ALL SELECT 'journey_status', journey_status FROM cur_journey
    UNION ALL SELECT 'session_status', s.session_status FROM cur_session AS s
)
SELECT column_name, value, count(*) AS n,
    round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY column_name)) / 10 AS pct
FROM pairs
GROUP BY column_name, value
