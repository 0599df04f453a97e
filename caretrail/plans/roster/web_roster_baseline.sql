SELECT web_roster.*, ms4 AS baseline_ms4, psychtr AS baseline_psychtr, psychhosp AS baseline_psychhosp
FROM web_roster JOIN lookup_in_array ON document_id = patient_id
