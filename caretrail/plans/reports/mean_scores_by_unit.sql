SELECT ubs_name, avg(phq_score) AS phq_mean, avg(gad_score) AS gad_mean FROM participant_profiles GROUP BY ALL
