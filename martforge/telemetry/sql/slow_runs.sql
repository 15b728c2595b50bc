-- Each finished run against the lower median of the ten runs before it in its setting.
WITH finished AS (
    SELECT * FROM mart_runs JOIN (
        SELECT run_id, max(end_ms) - min(start_ms) AS run_ms
        FROM step_spans GROUP BY run_id HAVING count(end_ms) = count(*)
    ) USING (run_id)
), compared AS (
    SELECT run_id, run_ms, count(*) OVER earlier AS earlier_runs, quantile_disc(run_ms, 0.5) OVER earlier AS baseline_ms
    FROM finished
    WINDOW earlier AS (
        PARTITION BY nodes, optimized, multiply ORDER BY started_at, run_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
    )
)
SELECT run_id, run_ms / 1000 AS seconds, earlier_runs::INT AS earlier_runs, baseline_ms / 1000 AS baseline_seconds,
       earlier_runs >= 3 AND 2 * run_ms > 3 * baseline_ms AS is_slow
FROM compared
