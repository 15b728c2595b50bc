-- The dense matrix of the typed reports and their steps, with the slow cells flagged.
WITH steps AS (
    SELECT DISTINCT unnest(map_keys(stages_timing)) AS step FROM run_history
), cells AS (
    SELECT run_id, step, coalesce(stages_timing[step], 0) AS seconds FROM run_history, steps
)
SELECT *,
       CASE WHEN seconds < 0 THEN '-' ELSE '' END || round(abs(seconds)::VARCHAR::DECIMAL(30, 16), 1) AS label,
       seconds > max(seconds) OVER () / 2 AS is_hot
FROM cells
