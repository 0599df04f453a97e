SELECT * EXCLUDE (attempts, items_answered, first_response_at, task_status)
FROM daily_task_adherence WHERE task_status = 'MISSED'
