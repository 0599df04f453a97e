WITH spellings AS (
    SELECT DISTINCT trim(org_id, blanks) AS id, upper(trim(org_name, blanks)) AS name, trim(city, blanks), city_title
    FROM user_fields JOIN flag_suspect_records USING (document_id) JOIN settings ON true
    WHERE NOT is_test_record
)
SELECT id AS health_unit_key, coalesce(nullif(name, ''), 'NI') AS ubs_name, city_title AS ubs_city,
    'ACTIVE' AS health_unit_status
FROM spellings
WHERE id NOT IN ('', 'UNK_UHS')
