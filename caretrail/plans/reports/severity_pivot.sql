SELECT
    instrument, ubs_name,
    max(participants) FILTER (band = 'Moderada') AS moderada,
    max(participants) FILTER (band = 'Moderadamente grave') AS moderadamente_grave,
    max(participants) FILTER (band = 'Grave') AS grave
FROM severity_by_unit
WHERE scope = 'UNIT'
GROUP BY ALL
HAVING sum(participants) > 0
