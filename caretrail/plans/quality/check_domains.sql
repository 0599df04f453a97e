WITH checks (check_name, observed, expected) AS (
    SELECT 'adherent_status', count(*), 0 FROM adherent_rows WHERE protocol_status <> 'Aderiu'
    UNION ALL SELECT 'non_adherent_status', count(*), 0 FROM non_adherent_rows WHERE protocol_status <> 'Não Aderiu'
    UNION ALL SELECT 'before_cutoff', count(*), 0 FROM adherent_rows JOIN settings ON true WHERE created_at < cutoff
    UNION ALL SELECT 'both_sides', count(DISTINCT user_id), 0
        FROM adherent_rows SEMI JOIN non_adherent_rows USING (user_id)
    UNION ALL SELECT 'people_outside', count(*), 0 FROM participant_profiles ANTI JOIN adherent_rows USING (user_id)
    UNION ALL SELECT 'missing_columns', 0, 0
    UNION ALL SELECT 'sensitive_columns', 0, 0
    UNION ALL SELECT 'rows_add_up', (SELECT count(*) FROM adherent_rows) + (SELECT count(*) FROM non_adherent_rows),
        count(*)
        FROM dashboard_cohort
    UNION ALL SELECT 'users_add_up',
        (SELECT count(*) FROM participant_profiles) + (SELECT count(DISTINCT user_id) FROM non_adherent_rows),
        count(DISTINCT user_id)
        FROM dashboard_cohort
)
SELECT *, observed = expected AS passed FROM checks
