SELECT ubs_city, ubs_name, gender_label, phq_nivel,
    if(count(*) < 5, NULL, count(*)) AS participants, if(count(*) < 5, NULL, avg(phq_score)) AS phq_mean,
    count(*) < 5 AS suppressed
FROM participant_profiles
GROUP BY ubs_city, ubs_name, gender_label, phq_nivel
