-- The session documents that can be curated, with their fields.
SELECT *, owner AS participant_master_id FROM session_fields SEMI JOIN filter_valid_keys USING (document_name)
