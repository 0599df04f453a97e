WITH RECURSIVE claims AS (
    SELECT participant_master_id AS id, unnest(['email', 'cpf', 'phone']) AS kind,
        unnest([
            lower(trim(json_value(payload, '$.email') ->> '$', blanks)),
            regexp_replace(json_value(payload, '$.cpf') ->> '$', '[^0-9]', '', 'g'),
            regexp_replace(json_value(payload, '$.phone') ->> '$', '[^0-9]', '', 'g')
        ]) AS value
    FROM cur_participant JOIN user_fields ON document_id = participant_master_id JOIN settings ON true
), usable AS (FROM claims WHERE value <> '' AND (kind = 'email' OR value <> repeat(value[1], length(value)))),
links AS (SELECT DISTINCT a.id, b.id AS other FROM usable AS a JOIN usable AS b USING (kind, value)),
reachable AS (
    SELECT participant_master_id, participant_master_id AS other FROM cur_participant
    UNION SELECT participant_master_id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT participant_master_id, min(other) AS person_id, count(*) AS accounts FROM reachable GROUP BY ALL
