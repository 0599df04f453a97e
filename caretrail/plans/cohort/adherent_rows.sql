SELECT * FROM dashboard_cohort WHERE protocol_status = 'Aderiu'
