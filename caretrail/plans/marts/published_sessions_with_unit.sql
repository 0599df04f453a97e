SELECT cur_session.*, health_unit_key FROM cur_session JOIN cur_participant USING (participant_master_id)
