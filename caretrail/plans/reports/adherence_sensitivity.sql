WITH users AS (SELECT user_id, phq_score, gad_score, bool_or(protocol_status = 'Aderiu') AS adherent
    FROM dashboard_cohort GROUP BY ALL),
scores AS (
    SELECT instrument, adherent, if(instrument = 'PHQ', phq_score, gad_score) AS score
    FROM (VALUES ('PHQ'), ('GAD')) AS instruments (instrument) LEFT JOIN users ON true
)
SELECT instrument, count(score) AS scored_all, avg(score) AS mean_all,
    count(score) FILTER (adherent) AS scored_adherent, avg(score) FILTER (adherent) AS mean_adherent,
    mean_adherent - mean_all AS delta
FROM scores
GROUP BY instrument
