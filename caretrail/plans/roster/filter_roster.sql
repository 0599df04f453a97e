SELECT * FROM web_roster WHERE status_whatsapp = 'Habilitado' AND completou_form_app = 'Sim'
