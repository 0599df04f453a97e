SELECT
    count(*) AS non_adherent_users,
    (SELECT count(DISTINCT user_id) FROM adherent_rows) AS adherent_users,
    coalesce(100 * count(*) / nullif(count(*) + (SELECT count(DISTINCT user_id) FROM adherent_rows), 0), 0)
        AS non_adherent_pct,
    count(coalesce(phq_score, gad_score)) AS with_score,
    count(*) - with_score AS without_score,
    count(*) FILTER (health_unit_key = 'UNK_UHS') AS unk_uhs_users,
    count(*) FILTER (health_unit_key = 'NO_MATCH') AS no_match_users
FROM (SELECT DISTINCT user_id, health_unit_key, phq_score, gad_score FROM non_adherent_rows)
