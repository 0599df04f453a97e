SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at)
FROM (
    SELECT 'users' AS collection, * FROM users_raw_changelog
    UNION ALL SELECT 'journeys', * FROM journeys_raw_changelog
    UNION ALL SELECT 'sessions', * FROM sessions_raw_changelog
    UNION ALL SELECT 'notifications', * FROM notifications_raw_changelog
    UNION ALL SELECT 'patient_feedback', * FROM patient_feedback_raw_changelog
)
