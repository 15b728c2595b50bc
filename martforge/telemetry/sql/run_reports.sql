-- Every registered run's report, with two decimals and halves rounded to even.
WITH steps AS (
    SELECT run_id, step, arg_max(end_ms - start_ms, seq) AS step_ms
    FROM step_spans WHERE end_ms IS NOT NULL GROUP BY ALL
), wall AS (
    SELECT run_id, max(end_ms) - min(start_ms) AS run_ms FROM step_spans GROUP BY run_id
), timings AS (
    SELECT run_id, list(step ORDER BY step) AS step_names,
           list(round_even(step_ms / 10, 0) / 100 ORDER BY step) AS step_seconds
    FROM steps GROUP BY run_id
), stages AS (
    SELECT app_id, count(*) AS total_stages, count(*) FILTER (status = 'COMPLETE') AS completed_stages,
           coalesce(sum(shuffle_read_bytes), 0)::DOUBLE / 1048576 AS shuffle_read_mb,
           coalesce(sum(shuffle_write_bytes), 0)::DOUBLE / 1048576 AS shuffle_write_mb
    FROM stage_records GROUP BY app_id
), jobs AS (
    SELECT app_id, count(*) AS total_jobs, count(*) FILTER (status = 'SUCCEEDED') AS succeeded_jobs
    FROM job_records GROUP BY app_id
)
SELECT run_id,
       nodes || 'Node_Opt-' || CASE WHEN optimized THEN 'True' ELSE 'False' END AS experiment,
       coalesce(round_even(run_ms / 10, 0) / 100, 0) AS execution_time_sec,
       coalesce(round_even((memory_used_mb::VARCHAR::DECIMAL(30, 16) * 100)::VARCHAR::DOUBLE, 0) / 100, 0)
           AS memory_used_mb,
       coalesce(total_jobs, 0) AS jobs_count,
       coalesce(total_stages, 0) AS stages_count,
       coalesce(completed_stages, 0) AS stages_completed,
       coalesce(round_even(shuffle_read_mb * 100, 0) / 100, 0) AS shuffle_read_mb,
       coalesce(round_even(shuffle_write_mb * 100, 0) / 100, 0) AS shuffle_write_mb,
       coalesce(step_names, []) AS step_names,
       coalesce(step_seconds, []) AS step_seconds
FROM mart_runs
LEFT JOIN wall USING (run_id) LEFT JOIN timings USING (run_id)
LEFT JOIN stages USING (app_id) LEFT JOIN jobs USING (app_id)
