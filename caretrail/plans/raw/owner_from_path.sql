SELECT
    document_name,
    nullif(regexp_extract(document_name, 'documents/users/([^/]+)', 1), '') AS score_owner,
    nullif(regexp_extract(document_name, '/users/([^/]+)/', 1), '') AS roster_owner
FROM journey_documents
