SELECT participant_master_id, journey_id,
    strftime(created_at, '%U')::BIGINT AS week_created, strftime(journey_updated_at, '%U')::BIGINT AS week_first_access,
    journey_updated_at::DATE - created_at::DATE AS approx_days_to_journey
FROM cur_participant LEFT JOIN cur_journey USING (participant_master_id)
