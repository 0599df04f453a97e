SELECT * FROM (SELECT participant_master_id, count(DISTINCT journey_id) AS n_journeys FROM cur_journey GROUP BY ALL)
WHERE n_journeys > 1
ORDER BY n_journeys DESC, participant_master_id
LIMIT 20
