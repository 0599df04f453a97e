SELECT participant_master_id, score_type, score_value, score_reference_date, score_quality_flag FROM cur_score_v1
