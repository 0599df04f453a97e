SELECT *
FROM (SELECT count(*) AS total_participants, count(DISTINCT participant_master_id) AS distinct_participants
    FROM cur_participant),
    (SELECT count(*) AS n_health_units FROM cur_health_unit),
    (
        SELECT count(*) AS total_journey_records, count(DISTINCT participant_master_id) AS participants_with_journey,
            count(DISTINCT journey_id) AS distinct_journey_types
        FROM cur_journey
    )
