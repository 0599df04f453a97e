SELECT
    health_unit_key, ubs_name, ubs_city,
    count(*) AS participant_count_ubs,
    count(*) FILTER (record_quality_flag = 'OK') AS participant_quality_ok_count,
    100 * participant_quality_ok_count / participant_count_ubs AS participant_quality_ok_percent
FROM cur_participant LEFT JOIN unit_labels USING (health_unit_key)
GROUP BY health_unit_key, ubs_name, ubs_city
