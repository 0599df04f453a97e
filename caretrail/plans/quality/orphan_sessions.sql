SELECT count(*) AS sessions_without_journey FROM cur_session ANTI
    JOIN cur_journey USING (participant_master_id, journey_id)
