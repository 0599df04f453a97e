SELECT participant_master_id, health_unit_key, record_quality_flag, created_at, ubs_name, ubs_city
FROM cur_participant LEFT JOIN cur_health_unit USING (health_unit_key)
