SELECT health_unit_key, count(*) FILTER (has_baseline) AS baseline_completed_count_ubs FROM participant_facts
    GROUP BY ALL
