-- The mart of the CSV exports whose header is right.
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
), exported AS (
    SELECT * EXCLUDE (line_no, raw_line, fields) FROM typed SEMI JOIN sound_files USING (file_name)
    WHERE len(fields) = 9 AND raw_line <> (SELECT line FROM header)
), clean AS (
    SELECT * FROM exported
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), heavy AS (
    SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50
), ranked AS (
    SELECT category_id, product_id, count(*) AS whale_interactions,
           rank() OVER (PARTITION BY category_id ORDER BY count(*) DESC)::INT AS rank
    FROM clean SEMI JOIN heavy USING (user_id)
    GROUP BY category_id, product_id
), stats AS (
    SELECT category_id, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
           count(*) AS total_events
    FROM clean GROUP BY category_id
)
SELECT * FROM ranked JOIN stats USING (category_id)
WHERE rank <= 5
ORDER BY total_events DESC, category_id, rank, product_id
