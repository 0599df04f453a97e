SELECT cur_journey.*, health_unit_key FROM cur_journey JOIN cur_participant USING (participant_master_id)
