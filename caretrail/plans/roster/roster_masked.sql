SELECT * FROM mask_identifiers WHERE status_whatsapp = 'Habilitado' AND completou_form_app = 'Sim'
