SELECT genero, status_whatsapp, completou_form_app, count(DISTINCT patient_id) AS pacientes,
    avg(jornadas) AS jornadas_media
FROM web_roster
GROUP BY ALL
