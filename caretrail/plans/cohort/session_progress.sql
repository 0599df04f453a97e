SELECT user_id, count(*) AS total_sessions, count(*) FILTER (completed) AS completed_sessions,
    100 * completed_sessions / total_sessions AS completion_pct
FROM (SELECT user_id, session_number, bool_or(is_completed) AS completed FROM adherent_rows GROUP BY ALL)
GROUP BY user_id
