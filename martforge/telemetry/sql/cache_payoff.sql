-- The mean seconds of each step in plain and in optimized mode, and their running difference.
WITH finished AS (
    SELECT * FROM mart_runs JOIN (
        SELECT run_id, max(end_ms) - min(start_ms) AS run_ms
        FROM step_spans GROUP BY run_id HAVING count(end_ms) = count(*)
    ) USING (run_id)
), steps AS (
    SELECT run_id, step, arg_max(end_ms - start_ms, seq) AS step_ms
    FROM step_spans WHERE end_ms IS NOT NULL GROUP BY ALL
), setting_steps AS (
    SELECT DISTINCT nodes, multiply, step FROM finished JOIN steps USING (run_id)
), means AS (
    SELECT nodes, multiply, step,
           avg(coalesce(step_ms, 0)) FILTER (NOT optimized) / 1000 AS plain_seconds,
           avg(coalesce(step_ms, 0)) FILTER (optimized) / 1000 AS optimized_seconds
    FROM finished JOIN setting_steps USING (nodes, multiply) LEFT JOIN steps USING (run_id, step)
    GROUP BY ALL
)
SELECT *, plain_seconds - optimized_seconds AS saved_seconds,
       sum(plain_seconds - optimized_seconds) OVER (PARTITION BY nodes, multiply ORDER BY step) AS saved_so_far
FROM means WHERE plain_seconds IS NOT NULL AND optimized_seconds IS NOT NULL
