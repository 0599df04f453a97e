-- The default parameters, and the constants by which payload values are read. Times are UTC.
SELECT
    TIMESTAMP '2026-04-26' AS as_of,
    TIMESTAMP '2026-01-28' AS cutoff,
    TIMESTAMP 'infinity' AS changes_before,
    array_to_string(
        [chr(code) FOR code IN [9, 10, 11, 12, 13, 32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288]]
        || [chr(code::INT) FOR code IN range(8192, 8203)], '') AS blanks,
    -62135596800 AS first_second,
    253402300799 AS last_second
