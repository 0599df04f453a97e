SELECT data_cadastro, patient_id[:6] || '…' AS patient_id_masked, genero, status_whatsapp, completou_form_app, jornadas
    FROM web_roster
