SELECT document_name, document_id, owner
FROM session_fields JOIN settings ON true
WHERE document_id IS NOT NULL AND trim(owner, blanks) <> ''
