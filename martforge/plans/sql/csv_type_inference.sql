-- The narrowest type that fits all values of each column of each export.
WITH split AS (
    SELECT *, [
        CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] AS fields
    FROM event_csv_lines
), cells AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS value
    FROM split
), filled AS (
    SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS is_integer FROM cells WHERE line_no > 1 AND value <> ''
)
SELECT file_name, column_no, head.value AS column_name, count(filled.value) AS filled_values, CASE
    WHEN count(filled.value) = 0 THEN 'string'
    WHEN bool_and(is_integer AND try_cast(filled.value AS INT) IS NOT NULL) THEN 'int'
    WHEN bool_and(is_integer AND try_cast(filled.value AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(regexp_full_match(filled.value, '[+-]?0*[0-9]{1,38}')) THEN 'decimal'
    WHEN bool_and(regexp_full_match(filled.value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'))
        THEN 'double'
    WHEN bool_and(regexp_full_match(filled.value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC')
                  AND try_cast(filled.value[:19] AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
    ELSE 'string'
END AS inferred_type
FROM cells AS head LEFT JOIN filled USING (file_name, width, column_no)
WHERE head.line_no = 1
GROUP BY file_name, column_no, head.value
