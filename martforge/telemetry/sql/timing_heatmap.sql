-- The dense matrix of the history files' runs and steps, with the slow cells flagged.
WITH listed AS (
    SELECT file_path, CASE WHEN json_valid(file_text) AND NOT regexp_matches(file_text, ',\s*\]\s*$') THEN
        CASE WHEN json_type(file_text) = 'ARRAY'
              AND len([1 FOR kind IN json_type(file_text, '$[*]') IF kind IS DISTINCT FROM 'OBJECT']) = 0
             THEN json_extract(file_text, '$[*]') END
    END AS items
    FROM report_files
), elements AS (
    SELECT file_path, (generate_subscripts(items, 1) - 1)::INT AS run_no, unnest(items) AS report FROM listed
), timings AS (
    SELECT file_path, run_no, entry.key AS step,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(entry.value AS DOUBLE) END AS seconds
    FROM elements, json_each(report, '$.stages_timing') AS entry
    WHERE json_type(report, '$.stages_timing') = 'OBJECT'
), cells AS (
    SELECT file_path, run_no, step, report ->> '$.experiment' AS experiment, coalesce(seconds, 0) AS seconds
    FROM (FROM elements, (SELECT DISTINCT step FROM timings)) LEFT JOIN timings USING (file_path, run_no, step)
)
SELECT *,
       CASE WHEN seconds < 0 THEN '-' ELSE '' END || round(abs(seconds)::VARCHAR::DECIMAL(30, 16), 1) AS label,
       seconds > max(seconds) OVER () / 2 AS is_hot
FROM cells
