SELECT ubs_name, unnest(['PHQ-9', 'GAD-7']) AS scale, unnest([phq_mean, gad_mean]) AS mean_score
    FROM mean_scores_by_unit
