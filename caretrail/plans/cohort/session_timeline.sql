SELECT user_id, session_number, 'Sessão ' || session_number AS session_label,
    if(bool_or(is_completed), 'Concluída', 'Não concluída') AS status
FROM adherent_rows
WHERE session_number IS NOT NULL
GROUP BY user_id, session_number
