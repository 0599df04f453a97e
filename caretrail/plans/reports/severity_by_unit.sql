SELECT 'UNIT' AS scope, ubs_name, instrument, band, band_order,
    count(*) FILTER (band = if(instrument = 'PHQ', phq_nivel, gad_nivel)) AS participants
FROM participant_profiles JOIN case_bands ON true
GROUP BY ALL
UNION ALL SELECT 'TOTAL', NULL, * FROM severity_totals
