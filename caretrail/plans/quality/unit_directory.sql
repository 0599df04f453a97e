SELECT * EXCLUDE (health_unit_status) FROM cur_health_unit
