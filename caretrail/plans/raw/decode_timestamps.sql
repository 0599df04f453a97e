SELECT document_id, created_at, created_at_precise, created_at_precise::DATE AS signup_date,
    epoch(date_trunc('second', created_at_precise))::BIGINT AS signup_seconds
FROM user_fields
