-- The upper-case spellings of each risk level.
SELECT 'BAIXO' AS level, unnest(['BAIXO', 'LOW', 'B']) AS spelling
UNION ALL SELECT 'MODERADO', unnest(['MODERADO', 'MODERATE', 'M', 'MED'])
UNION ALL SELECT 'ALTO', unnest(['ALTO', 'HIGH', 'A', 'H'])
