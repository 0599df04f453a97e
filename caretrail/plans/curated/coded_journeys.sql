-- Journey documents with their recoded type, status and instrument.
SELECT j.*, journey_type, journey_status, instrument, coalesce(trim(owner, blanks), '') <> '' AS is_owned
FROM journey_fields AS j
JOIN recode_journey AS r ON j.type_text IS NOT DISTINCT FROM r.type_text
    AND j.enabled_text IS NOT DISTINCT FROM r.enabled_text
JOIN settings ON true
