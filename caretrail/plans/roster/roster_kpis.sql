SELECT
    count(*) AS patients,
    count(*) FILTER (status_whatsapp = 'Habilitado') AS messaging_enabled,
    100 * messaging_enabled / nullif(patients, 0) AS messaging_pct,
    count(*) FILTER (completou_form_app = 'Sim') AS form_completed,
    100 * form_completed / nullif(patients, 0) AS form_pct,
    avg(jornadas) AS mean_journeys
FROM web_roster
