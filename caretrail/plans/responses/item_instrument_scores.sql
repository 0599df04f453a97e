WITH answers AS (
    SELECT *, try_cast(regexp_extract(response_value, '^[+-]?[0-9]+$') AS BIGINT) AS number,
        CASE WHEN number BETWEEN 0 AND if(instrument = 'IGI', 4, 3) THEN number END AS points,
        (SELECT count(*) FROM meta_item AS sibling
            WHERE sibling.template_id = item.template_id AND sibling.instrument = item.instrument) AS items_expected
    FROM cur_item_response JOIN meta_item AS item USING (item_id)
    WHERE response_status = 'VALID' AND instrument IN ('PHQ', 'GAD', 'IGI')
), scored AS (
    SELECT attempt_id, instrument, participant_master_id, items_expected, count(points) AS items_scored,
        CASE WHEN items_scored = items_expected THEN sum(points)::BIGINT END AS score, max(responded_at) AS assessed_at
    FROM answers GROUP BY attempt_id, instrument, participant_master_id, items_expected
)
SELECT *, row_number() OVER series AS assessment_number,
    score - first_value(score) OVER series AS change_from_baseline, score - lag(score) OVER series AS change_from_previous
FROM scored WHERE score IS NOT NULL AND assessed_at IS NOT NULL
WINDOW series AS (PARTITION BY participant_master_id, instrument ORDER BY assessed_at, attempt_id)
UNION ALL BY NAME
SELECT * FROM scored WHERE score IS NULL OR assessed_at IS NULL
