SELECT * FROM logged_changes
QUALIFY row_number() OVER (PARTITION BY collection, document_name ORDER BY changed_at DESC, event_id DESC) = 1
    AND operation <> 'DELETE'
