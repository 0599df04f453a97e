SELECT health_unit_key, sum(completed_journeys)::BIGINT AS completed_journeys_count_ubs FROM participant_facts
    GROUP BY ALL
