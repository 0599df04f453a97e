SELECT document_id, city, is_test_record
FROM user_fields JOIN flag_suspect_records USING (document_id)
WHERE is_test_record IS NOT TRUE
