WITH spellings AS (
    SELECT type_text, enabled_text, count(*) AS n,
        nullif(upper(trim(type_text, blanks)), '') AS label, lower(trim(enabled_text, blanks)) AS switch
    FROM journey_fields JOIN settings ON true GROUP BY ALL
)
SELECT type_text, enabled_text, n,
    CASE WHEN label IN ('GAD', 'ANXIETY', 'ANSIEDADE') THEN 'ANXIETY'
        WHEN label IN ('PHQ', 'DEPRESSION', 'DEPRESSAO', 'DEPRESSÃO') THEN 'DEPRESSION'
        ELSE coalesce(label, 'UNKNOWN') END AS journey_type,
    CASE switch WHEN 'true' THEN 'ACTIVE' WHEN 'false' THEN 'INACTIVE' ELSE 'UNKNOWN' END AS journey_status,
    CASE WHEN upper(type_text) IN ('GAD', 'ANXIETY') THEN 'GAD_JOURNEY'
        WHEN upper(type_text) IN ('PHQ', 'DEPRESSION', 'DEPRESSAO', 'DEPRESSÃO') THEN 'PHQ_JOURNEY'
        ELSE 'OTHER_JOURNEY' END AS instrument
FROM spellings
