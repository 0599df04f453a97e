SELECT band_order, age_band, count(user_id) AS participants
FROM unnest(['< 18', '18–29', '30–39', '40–49', '50–59', '60–69', '70–79', '80+', 'Não informado'])
    WITH ORDINALITY AS bands (age_band, band_order)
LEFT JOIN (FROM participant_profiles JOIN age_bands ON participant_master_id = user_id) USING (age_band)
GROUP BY ALL
