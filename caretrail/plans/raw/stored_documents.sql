SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at)
FROM (
    SELECT 'users' AS collection, * FROM users_raw_latest
    UNION ALL BY NAME SELECT 'journeys' AS collection, * FROM journeys_raw_latest
    UNION ALL BY NAME SELECT 'sessions' AS collection, * FROM sessions_raw_latest
)
