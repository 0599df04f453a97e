SELECT health_unit_key, count(*) FILTER (active_last_week) AS active_participants_ubs FROM participant_facts
    GROUP BY ALL
