SELECT
    user_id, journey_id,
    try_cast(regexp_extract(trim(COLUMNS('first_form_ts|last_access_seconds'), blanks), '^[+-]?[0-9]+$') AS BIGINT)
        AS "\0",
    list_filter(
        [try_cast(regexp_extract(trim(session_number, blanks), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)],
        lambda number: isfinite(number))[1] AS session_number,
    MAP {'true': true, 'false': false}[lower(enabled)] AS enabled,
    MAP {'true': true, 'false': false}[lower(is_completed)] AS is_completed
FROM flat_snapshot JOIN settings ON true
