-- One typed row per element of each readable job listing.
WITH listed AS (
    SELECT app_id, CASE WHEN json_valid(jobs_json) AND NOT regexp_matches(jobs_json, ',\s*\]\s*$') THEN
        CASE WHEN json_type(jobs_json) = 'ARRAY'
              AND len([1 FOR kind IN json_type(jobs_json, '$[*]') IF kind IS DISTINCT FROM 'OBJECT']) = 0
             THEN json_extract(jobs_json, '$[*]') END
    END AS items
    FROM monitor_dumps
), elements AS (
    SELECT app_id, (generate_subscripts(items, 1) - 1)::INT AS record_no, unnest(items) AS job FROM listed
)
SELECT app_id, record_no,
       CASE WHEN json_type(job, '$.jobId') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(job ->> '$.jobId' AS BIGINT) END AS job_id,
       job ->> '$.name' AS job_name,
       job ->> '$.status' AS status,
       CASE WHEN json_type(job, '$.stageIds') = 'ARRAY'
             AND list_has_all(['BIGINT', 'UBIGINT'], json_type(job, '$.stageIds[*]'))
            THEN try_cast(job -> '$.stageIds' AS BIGINT[]) END AS stage_ids
FROM elements
