SELECT *, (SELECT count(*) FROM dashboard_cohort WHERE ubs_status = 'Sem UBS/município informado') AS rows_without_unit
FROM non_adherent_kpis
