-- The last closed span of each run and step, beside the run's wall time.
WITH steps AS (
    SELECT run_id, step, arg_max(end_ms - start_ms, seq) AS step_ms
    FROM step_spans WHERE end_ms IS NOT NULL GROUP BY ALL
), wall AS (
    SELECT run_id, max(end_ms) - min(start_ms) AS run_ms FROM step_spans GROUP BY run_id
)
SELECT run_id, step, step_ms / 1000 AS seconds, run_ms / 1000 AS run_seconds FROM steps JOIN wall USING (run_id)
