WITH spans AS (
    SELECT later.*, earlier.score AS start_score, (
        SELECT count(DISTINCT (journey_id, session_number)) FROM session_event_times AS done
        WHERE done.participant_master_id = later.participant_master_id AND session_number IS NOT NULL
            AND completed_at > earlier.assessed_at AND completed_at <= later.assessed_at
    ) AS sessions_completed
    FROM score_change AS earlier JOIN score_change AS later USING (participant_master_id, instrument)
    WHERE later.assessment_number = earlier.assessment_number + 1 AND later.assessed_at > earlier.assessed_at
        AND least(earlier.score, later.score) >= 0
        AND greatest(earlier.score, later.score) <= if(instrument = 'PHQ', 27, 21)
), overall AS (
    SELECT instrument, CASE WHEN count(DISTINCT sessions_completed) > 1 AND count(DISTINCT change_from_previous) > 1
        THEN corr(sessions_completed, change_from_previous) END AS correlation
    FROM spans GROUP BY instrument
)
SELECT instrument, sessions_completed, count(*) AS intervals, count(DISTINCT participant_master_id) AS participants,
    avg(start_score) AS mean_start_score, avg(days_since_previous) AS mean_days,
    avg(change_from_previous) AS mean_change, stddev_samp(change_from_previous) AS stddev_change, correlation
FROM spans JOIN overall USING (instrument)
GROUP BY ALL
