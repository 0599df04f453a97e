SELECT DISTINCT trim(city, blanks) AS city_in_raw, 'ausente_no_curado' AS status
FROM user_fields JOIN flag_suspect_records USING (document_id) JOIN settings ON true
WHERE is_test_record
