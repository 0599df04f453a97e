SELECT participant_master_id, gender, risk, health_unit_key, record_quality_flag FROM cur_participant
