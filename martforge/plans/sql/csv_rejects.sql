-- The export lines that give no clean event, with the first reason.
WITH header AS (
    SELECT 'event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session' AS line
), sound_files AS (
    SELECT file_name FROM event_csv_lines WHERE line_no = 1 AND raw_line = (SELECT line FROM header)
), split AS (
    SELECT *, [
        CASE WHEN field LIKE '"%' THEN replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] AS fields
    FROM event_csv_lines
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC')
                THEN try_cast(fields[1][:19] AS TIMESTAMP) END AS event_time,
           nullif(fields[2], '') AS event_type,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN try_cast(fields[4] AS BIGINT) END AS category_id,
           nullif(fields[5], '') AS category_code,
           nullif(fields[6], '') AS brand,
           CASE WHEN fields[7] = 'NaN'
                  OR regexp_full_match(fields[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(fields[7] AS DOUBLE))
                THEN try_cast(fields[7] AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(fields[8], '[+-]?[0-9]+') THEN try_cast(fields[8] AS BIGINT) END AS user_id,
           nullif(fields[9], '') AS user_session
    FROM split
), judged AS (
    SELECT file_name, line_no, raw_line, CASE
        WHEN file_name NOT IN (SELECT file_name FROM sound_files) THEN 'wrong_header'
        WHEN raw_line = '' THEN 'blank'
        WHEN raw_line = (SELECT line FROM header) THEN 'repeated_header'
        WHEN len(fields) <> 9 THEN 'field_count'
        WHEN fields[3] <> '' AND product_id IS NULL OR fields[4] <> '' AND category_id IS NULL
          OR fields[7] <> '' AND price IS NULL OR fields[8] <> '' AND user_id IS NULL THEN 'bad_value'
        WHEN '' IN (fields[3], fields[4], fields[7], fields[8]) OR isnan(price) THEN 'incomplete'
    END AS reason
    FROM typed WHERE line_no > 1
)
SELECT * FROM judged WHERE reason IS NOT NULL
