SELECT 'adherent' AS domain, * FROM dashboard_cohort WHERE protocol_status = 'Aderiu'
UNION ALL BY NAME
SELECT 'non_adherent' AS domain, * FROM dashboard_cohort WHERE protocol_status = 'Não Aderiu'
UNION ALL BY NAME
SELECT 'people' AS domain, * EXCLUDE (session_number, is_completed, completed_date)
FROM dashboard_cohort
WHERE protocol_status = 'Aderiu'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ubs_name, ubs_city) = 1
