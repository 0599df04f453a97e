WITH placements AS (
    SELECT *,
        upper(health_unit_key) IN ('UNK_UHS', 'NO_MATCH')
        OR (upper(health_unit_key) IN ('NONE', 'NULL', 'NAN') AND 'NÃO RESPONDEU' IN (upper(ubs_name), upper(ubs_city)))
            AS unplaced
    FROM clean_territory
)
SELECT * EXCLUDE (unplaced),
    if(unplaced, 'Não Aderiu', 'Aderiu') AS protocol_status,
    if(unplaced, 'Sem UBS/município informado', 'UBS/município informado') AS ubs_status
FROM placements
