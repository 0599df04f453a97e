-- The moderate and worse bands of each instrument.
SELECT instrument, band, band_order::BIGINT AS band_order
FROM (VALUES
    ('PHQ', 'Moderada', 1), ('PHQ', 'Moderadamente grave', 2), ('PHQ', 'Grave', 3), ('GAD', 'Moderada', 1),
    ('GAD', 'Grave', 2)
) AS bands (instrument, band, band_order)
