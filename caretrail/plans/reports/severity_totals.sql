SELECT instrument, band, band_order, count(user_id) AS participants
FROM case_bands LEFT JOIN participant_profiles ON band = if(instrument = 'PHQ', phq_nivel, gad_nivel)
GROUP BY ALL
