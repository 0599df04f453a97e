WITH candidates AS (
    SELECT participant_id, score_total, instrument[:3] AS family,
        row_number() OVER (
            PARTITION BY participant_id, family
            ORDER BY score_total IS NULL, score_timestamp DESC NULLS LAST, source_document_id DESC NULLS LAST,
            instrument
        ) AS recency
    FROM latest_score
)
SELECT
    participant_id,
    max(score_total) FILTER (family = 'PHQ') AS phq_score,
    max(score_total) FILTER (family = 'GAD') AS gad_score,
    max(score_total) FILTER (family = 'PHQ' AND recency = 1) AS phq_latest,
    max(score_total) FILTER (family = 'GAD' AND recency = 1) AS gad_latest
FROM candidates
GROUP BY ALL
