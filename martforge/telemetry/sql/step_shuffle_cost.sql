-- Each run's stages by the step during which they were submitted.
WITH charged AS (
    SELECT run.run_id, stage.*, coalesce((
        SELECT arg_max(step, seq) FROM step_spans AS span
        WHERE span.run_id = run.run_id AND start_ms <= submitted_ms AND (end_ms IS NULL OR end_ms > submitted_ms)
    ), '(none)') AS step
    FROM mart_runs AS run JOIN stage_records AS stage USING (app_id)
    WHERE submitted_ms IS NOT NULL
)
SELECT run_id, step, count(*) AS stages, coalesce(sum(num_complete_tasks), 0)::BIGINT AS tasks,
       coalesce(sum(input_bytes), 0)::DOUBLE / 1048576 AS input_mb,
       coalesce(sum(shuffle_read_bytes), 0)::DOUBLE / 1048576 AS read_mb,
       coalesce(sum(shuffle_write_bytes), 0)::DOUBLE / 1048576 AS write_mb
FROM charged GROUP BY ALL
