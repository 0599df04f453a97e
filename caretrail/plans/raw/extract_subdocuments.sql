SELECT
    document_id,
    CASE WHEN json_type(payload, '$.organization') = 'OBJECT' THEN payload ->> '$.organization' END
        AS organization_json,
    CASE WHEN json_type(payload, '$.source') = 'OBJECT' THEN payload ->> '$.source' END AS source_json,
    CASE WHEN json_type(payload, '$.whatsapp') = 'OBJECT' THEN payload ->> '$.whatsapp' END AS whatsapp_json,
    CASE WHEN json_type(payload, '$.forms') = 'ARRAY' THEN payload ->> '$.forms' END AS forms_json,
    CASE WHEN json_type(payload, '$.baseline') = 'ARRAY' THEN payload ->> '$.baseline' END AS baseline_json
FROM user_fields
