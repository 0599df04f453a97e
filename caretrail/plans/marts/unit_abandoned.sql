SELECT health_unit_key, count(*) FILTER (abandoned) AS abandoned_participants_count_ubs FROM participant_facts
    GROUP BY ALL
