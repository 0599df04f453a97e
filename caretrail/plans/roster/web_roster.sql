SELECT
    document_id AS patient_id,
    created_at_precise::DATE AS data_cadastro,
    g.roster AS genero,
    if((payload ->> '$.whatsapp.authorizedNotifications') = 'true', 'Habilitado', 'Desabilitado') AS status_whatsapp,
    if((json_value(payload, '$.forms[0].status') ->> '$') <> '', 'Sim', 'Não') AS completou_form_app,
    num_jornadas AS jornadas,
    org_name,
    json_value(payload, '$.organization.validate') ->> '$' AS org_validate,
    json_value(payload, '$.source.name') ->> '$' AS source_name,
    json_value(payload, '$.whatsapp.whatsappId') ->> '$' AS whatsapp_id,
    json_value(payload, '$.whatsapp.lastConfirmationResponseAt') ->> '$' AS whatsapp_last_confirm
FROM user_fields AS u
SEMI JOIN filter_raw_flags USING (document_id)
JOIN enabled_journeys ON user_id = document_id
JOIN recode_gender AS g ON g.gender_text IS NOT DISTINCT FROM u.gender_text JOIN settings ON true
WHERE created_at_precise >= cutoff
