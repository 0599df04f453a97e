SELECT document_name, document_id FROM user_fields JOIN flag_suspect_records USING (document_id) WHERE passes_raw_flags
