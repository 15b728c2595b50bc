-- The mean load of the measured runs of each setting.
WITH stages AS (
    SELECT app_id, coalesce(sum(input_bytes), 0) AS input_bytes, coalesce(sum(shuffle_read_bytes), 0) AS read_bytes,
           coalesce(sum(shuffle_write_bytes), 0) AS write_bytes, coalesce(sum(num_complete_tasks), 0) AS tasks
    FROM stage_records GROUP BY app_id
), measured AS (
    SELECT * FROM stages JOIN (SELECT app_id, count(*) AS jobs FROM job_records GROUP BY app_id) USING (app_id)
)
SELECT nodes, optimized, multiply, count(*) AS runs, count(measured.app_id) AS measured_runs,
       avg(input_bytes) / 1073741824 AS input_gb, avg(read_bytes) / 1048576 AS shuffle_read_mb,
       avg(write_bytes) / 1048576 AS shuffle_write_mb, avg(tasks) AS tasks, avg(jobs) AS jobs
FROM mart_runs LEFT JOIN measured USING (app_id) GROUP BY ALL
