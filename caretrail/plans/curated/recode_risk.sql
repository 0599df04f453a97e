SELECT risk_text, count(*) AS n, coalesce(level, 'NAO_CLASSIFICADO') AS risk
FROM (FROM user_fields JOIN settings ON true) LEFT JOIN risk_levels ON spelling = upper(trim(risk_text, blanks))
GROUP BY ALL
