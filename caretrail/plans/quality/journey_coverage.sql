SELECT unnest(['com_jornada', 'sem_jornada']) AS status,
    unnest([count(*) FILTER (covered), count(*) FILTER (NOT covered)]) AS n
FROM (SELECT participant_master_id IN (SELECT participant_master_id FROM cur_journey) AS covered FROM cur_participant)
