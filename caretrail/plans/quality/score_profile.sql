SELECT
    score_type, score_source, count(*) AS n,
    round(avg(score_value)::DECIMAL(30, 10), 2)::DOUBLE AS avg_score, min(score_value) AS min_score,
    max(score_value) AS max_score,
    count(*) FILTER (score_quality_flag = 'OK') AS n_ok,
    count(*) FILTER (score_quality_flag = 'WARN') AS n_warn,
    count(*) FILTER (score_quality_flag = 'FAIL') AS n_fail
FROM cur_score_v1
GROUP BY ALL
