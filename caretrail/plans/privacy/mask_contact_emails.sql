SELECT DISTINCT user_id,
    CASE WHEN position > 0 THEN address[:least(3, position - 1)] || '***' || address[position:] END AS email_masked
FROM (SELECT user_id, trim(email, blanks) AS address, instr(address, '@') AS position FROM flat_snapshot
    JOIN settings ON true)
WHERE user_id IS NOT NULL
