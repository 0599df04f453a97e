-- The labels that every mart row carries.
SELECT
    date_trunc('week', as_of)::DATE AS period_start_date,
    as_of::DATE AS period_end_date,
    'Not available: insomnia scores (IGI), notifications, chatbot use and help requests.'
    || ' Sessions carry no due date, so none is overdue. Eligibility, downloads and days to the app are proxies.'
        AS inherited_limits_note,
    as_of AS snapshot_timestamp
FROM settings
