SELECT ubs_name, coalesce(100 * count(*) FILTER (is_completed) / nullif(count(is_completed), 0), 0) AS completion_pct
FROM adherent_rows
GROUP BY ALL
