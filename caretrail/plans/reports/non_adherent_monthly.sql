SELECT strftime(created_at, '%Y-%m') AS signup_month, count(DISTINCT user_id) AS participants,
    min(min(created_at)) OVER () AS first_signup, max(max(created_at)) OVER () AS last_signup
FROM non_adherent_rows
GROUP BY signup_month
