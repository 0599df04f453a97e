WITH placed AS (
    SELECT participant_master_id, created_at, count(*) AS u, greatest(count(DISTINCT ubs_city), 1) AS c
    FROM participant_with_unit GROUP BY ALL
), lags AS (
    SELECT participant_master_id, first_access::DATE - created_at::DATE AS days,
        c::DOUBLE * greatest(1, u * session_count) * greatest(1, u * journey_count) * greatest(1, u * score_count)
            AS weight
    FROM placed JOIN participant_facts USING (participant_master_id)
    WHERE days IS NOT NULL
)
SELECT
    management_scope_type, management_scope_key,
    count(days) AS dated_participants,
    avg(days) AS mean_days,
    sum(rows_in_scope * weight * days) / sum(rows_in_scope * weight) AS weighted_mean_days
FROM scope_members LEFT JOIN lags USING (participant_master_id)
GROUP BY ALL
