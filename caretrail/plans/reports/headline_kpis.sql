WITH selections (selection, cities, units) AS (VALUES
    ('ALL', [], []),
    ('CITIES', ['São Belquirão', 'Valdorim-Açu'], []),
    ('UNITS', [], ['UBS CENTRAL']),
    ('BOTH', ['São Belquirão', 'Valdorim-Açu'], ['UBS CENTRAL'])
), places AS (
    SELECT DISTINCT selection, ubs_city, ubs_name FROM adherent_rows
    JOIN selections ON (cities = [] OR ubs_city IN cities) AND (units = [] OR ubs_name IN units)
), completion AS (
    SELECT selection, 100 * count(*) FILTER (is_completed) / count(*) AS pct FROM places NATURAL JOIN adherent_rows
        GROUP BY ALL
)
SELECT selection, count(user_id) AS participants, avg(phq_score) AS phq_mean, avg(gad_score) AS gad_mean,
    coalesce(max(pct), 0) AS completion_pct
FROM selections
LEFT JOIN (FROM places NATURAL JOIN participant_profiles) USING (selection)
LEFT JOIN completion USING (selection)
GROUP BY ALL
