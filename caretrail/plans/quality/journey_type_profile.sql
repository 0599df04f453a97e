SELECT journey_type, count(*) AS n, count(DISTINCT participant_master_id) AS n_participants FROM cur_journey
    GROUP BY ALL
