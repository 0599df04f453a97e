SELECT roster_owner AS user_id, bool_or(is_finished) AS has_completed_journey, count(*) AS num_jornadas
FROM journey_fields JOIN owner_from_path USING (document_name)
WHERE lower(enabled_text) = 'true'
GROUP BY ALL
