-- Each run's wall time.
SELECT run_id, (max(end_ms) - min(start_ms)) / 1000 AS seconds FROM step_spans GROUP BY run_id
