SELECT
    participant_master_id,
    year(as_of) - year(born_at) - (strftime(as_of, '%m%d') < strftime(born_at, '%m%d'))::INT AS age,
    CASE WHEN age IS NULL THEN 'Não informado' WHEN age < 18 THEN '< 18' WHEN age < 30 THEN '18–29'
        WHEN age >= 80 THEN '80+' ELSE format('{0}0–{0}9', age // 10) END AS age_band
FROM cur_participant JOIN user_fields ON document_id = participant_master_id JOIN settings ON true
