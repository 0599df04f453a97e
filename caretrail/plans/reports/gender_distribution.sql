SELECT gender_label, count(*) AS participants FROM participant_profiles GROUP BY ALL
