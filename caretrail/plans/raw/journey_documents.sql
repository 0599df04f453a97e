-- The stored journeys may lack the path_params column.
SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at) FROM journeys_raw_latest
UNION ALL BY NAME
SELECT NULL::VARCHAR AS path_params WHERE false
