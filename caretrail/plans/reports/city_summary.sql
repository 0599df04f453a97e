SELECT ubs_city, count(*) AS participants, count(DISTINCT ubs_name) AS units,
    round_even((10 * avg(COLUMNS('(.*)_score')))::DECIMAL(30, 9), 0)::DOUBLE / 10 AS "\1_mean"
FROM participant_profiles
GROUP BY ubs_city
