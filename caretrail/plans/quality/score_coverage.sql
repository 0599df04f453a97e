SELECT unnest(['com_escore', 'sem_escore']) AS status,
    unnest([count(*) FILTER (covered), count(*) FILTER (NOT covered)]) AS n
FROM (SELECT participant_master_id IN (SELECT participant_master_id FROM cur_score_v1) AS covered FROM cur_participant)
