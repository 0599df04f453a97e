SELECT
    document_id,
    coalesce(nullif(trim(org_id, blanks), ''), 'UNK_UHS') AS org_id,
    coalesce(nullif(upper(trim(org_name, blanks)), ''), 'NI') AS org_name,
    coalesce(nullif(city_title, ''), 'UNK') AS city
FROM user_fields JOIN settings ON true
