SELECT participant_master_id, ubs_city, created_at, min(journey_updated_at) AS first_access
FROM participant_with_unit LEFT JOIN cur_journey USING (participant_master_id)
GROUP BY ALL
