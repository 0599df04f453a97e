WITH texts AS (
    SELECT *, trim(payload ->> '$.completedDate', blanks) AS written, if(written LIKE '%/%', 'DAY', 'ISO') AS form
    FROM owned_sessions JOIN settings ON true WHERE is_completed
), parsed AS (
    -- A date counts only if writing it out again gives the same text.
    SELECT *, try_strptime(written, ['%d/%m/%Y', '%Y-%m-%dT%H:%M:%S.%gZ']) AS guess,
        CASE WHEN year(guess) > 0 AND written IN (strftime(guess, '%d/%m/%Y'), strftime(guess, '%Y-%m-%dT%H:%M:%S.%gZ'))
            THEN guess END AS completed_at
    FROM texts
)
SELECT document_name, participant_master_id, journey_id, session_number, completed_at,
    if(completed_at IS NULL, 'NULL_TECH', form) AS time_source,
    (epoch_us(completed_at) - lag(epoch_us(completed_at)) OVER (
        PARTITION BY participant_master_id, journey_id ORDER BY completed_at NULLS LAST, document_name
    )) / 3600e6 AS hours_since_previous
FROM parsed
