SELECT score_type, score_quality_flag, count(*) AS n FROM cur_score_v1 GROUP BY ALL
