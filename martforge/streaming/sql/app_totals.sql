-- Each application's stage, shuffle and job totals.
WITH stages AS (
    SELECT app_id, count(*) AS total_stages, count(*) FILTER (status = 'COMPLETE') AS completed_stages,
           coalesce(sum(shuffle_read_bytes), 0)::DOUBLE / 1048576 AS shuffle_read_mb,
           coalesce(sum(shuffle_write_bytes), 0)::DOUBLE / 1048576 AS shuffle_write_mb
    FROM stage_records GROUP BY app_id
), jobs AS (
    SELECT app_id, count(*) AS total_jobs, count(*) FILTER (status = 'SUCCEEDED') AS succeeded_jobs
    FROM job_records GROUP BY app_id
)
SELECT app_id, coalesce(total_stages, 0) AS total_stages, coalesce(completed_stages, 0) AS completed_stages,
       coalesce(shuffle_read_mb, 0) AS shuffle_read_mb, coalesce(shuffle_write_mb, 0) AS shuffle_write_mb,
       coalesce(total_jobs, 0) AS total_jobs, coalesce(succeeded_jobs, 0) AS succeeded_jobs
FROM stages FULL JOIN jobs USING (app_id)
