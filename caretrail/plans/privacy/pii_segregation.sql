SELECT
    participant_master_id, sha256('participant::' || participant_master_id) AS surrogate_key, health_unit_key,
    coalesce(trim(json_value(payload, '$.name') ->> '$', blanks), '') <> '' AS has_name,
    coalesce(trim(json_value(payload, '$.email') ->> '$', blanks), '') <> '' AS has_email,
    coalesce(trim(json_value(payload, '$.cpf') ->> '$', blanks), '') <> '' AS has_cpf,
    coalesce(trim(json_value(payload, '$.phone') ->> '$', blanks), '') <> '' AS has_phone,
    born_at IS NOT NULL AS has_birth_date,
    MAP {'true': true, 'false': false}[lower(payload ->> '$.termsOfConsent')] AS consented
FROM cur_participant JOIN user_fields ON document_id = participant_master_id JOIN settings ON true
