SELECT
    u.document_id AS participant_master_id,
    u.document_id AS source_document_id,
    json_value(payload, '$.id') ->> '$' AS source_user_id,
    NULL::VARCHAR AS source_respondent_id,
    'RESOLVED_DOCUMENT' AS id_reconciliation_status,
    g.curated AS gender,
    r.risk,
    coalesce(nullif(trim(org_id, blanks), ''), 'UNK_UHS') AS health_unit_key,
    is_test_record,
    created_at,
    json_value(payload, '$.group') ->> '$' AS participant_group,
    json_value(payload, '$.source') ->> '$' AS registration_source,
    if(gender = 'NAO_INFORMADO' OR r.risk = 'NAO_CLASSIFICADO' OR health_unit_key = 'UNK_UHS', 'WARN', 'OK')
        AS record_quality_flag
FROM user_fields AS u
JOIN filter_test_city USING (document_id)
JOIN recode_gender AS g ON g.gender_text IS NOT DISTINCT FROM u.gender_text
JOIN recode_risk AS r ON r.risk_text IS NOT DISTINCT FROM u.risk_text JOIN settings ON true
WHERE trim(u.document_id, blanks) <> ''
