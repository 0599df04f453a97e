-- The least (name, city) pair of each unit key.
SELECT DISTINCT ON (health_unit_key) health_unit_key, ubs_name, ubs_city FROM cur_health_unit ORDER BY ubs_name,
    ubs_city
