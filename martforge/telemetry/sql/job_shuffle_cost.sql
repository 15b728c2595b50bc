-- Tasks and shuffle volume per job; a stage belongs to the lowest job that lists it.
WITH jobs AS (
    SELECT DISTINCT app_id, job_id FROM job_records WHERE job_id IS NOT NULL
), links AS (
    SELECT *, job_id = min(job_id) OVER (PARTITION BY app_id, stage_id) AS owned
    FROM (SELECT DISTINCT app_id, job_id, unnest(stage_ids) AS stage_id FROM job_records)
    WHERE job_id IS NOT NULL AND stage_id IS NOT NULL
), stages AS (
    SELECT app_id, stage_id, sum(num_complete_tasks) AS tasks, sum(shuffle_read_bytes) AS read_bytes,
           sum(shuffle_write_bytes) AS write_bytes
    FROM stage_records GROUP BY ALL
)
SELECT app_id, job_id, count(links.stage_id) AS linked_stages, count(*) FILTER (owned) AS owned_stages,
       count(links.stage_id) - count(stages.stage_id) AS missing_stages,
       coalesce(sum(tasks) FILTER (owned), 0)::BIGINT AS tasks,
       coalesce(sum(read_bytes) FILTER (owned), 0)::DOUBLE / 1048576 AS read_mb,
       coalesce(sum(write_bytes) FILTER (owned), 0)::DOUBLE / 1048576 AS write_mb
FROM jobs LEFT JOIN links USING (app_id, job_id) LEFT JOIN stages USING (app_id, stage_id)
GROUP BY ALL
