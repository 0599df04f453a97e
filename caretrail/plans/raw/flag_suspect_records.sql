SELECT
    document_id,
    nullif(upper(trim(city, blanks)), '') IN ('FAKE CITY', 'TEST', 'TESTE', 'TESTCITY', 'TESTE CITY') AS is_test_record,
    lower(payload ->> '$.isTestUser') IS DISTINCT FROM 'true'
        AND lower(payload ->> '$.isTest') IS DISTINCT FROM 'true'
        AND coalesce(json_value(payload, '$.invalid') ->> '$', 'false') = 'false' AS passes_raw_flags,
    coalesce(
        'true' IN (
            lower(trim(payload ->> '$.isTestUser', blanks)),
            lower(trim(payload ->> '$.invalid', blanks)),
            lower(trim(payload ->> '$.organization.testEnvironment', blanks))
        ) OR regexp_matches(lower(city), 'test|fake|load|carga|break|quebra'),
        false) AS test_invalid_flag,
    test_invalid_flag OR lower(trim(payload ->> '$.isTest', blanks)) IS NOT DISTINCT FROM 'true'
        AS test_invalid_flag_wide
FROM user_fields JOIN settings ON true
