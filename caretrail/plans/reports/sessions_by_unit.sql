SELECT
    ubs_city, ubs_name,
    count(DISTINCT user_id) AS participantes,
    count(DISTINCT session_number) AS total_sessoes,
    count(*) FILTER (is_completed) AS sessoes_concluidas,
    round_even(1000 * sessoes_concluidas / nullif(total_sessoes, 0), 0) / 10 AS taxa_conclusao_pct
FROM adherent_rows
GROUP BY ubs_city, ubs_name
