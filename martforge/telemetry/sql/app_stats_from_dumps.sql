-- Each application's totals from its saved listings, as far as they can be read.
WITH decoded AS (
    SELECT app_id, CASE WHEN json_valid(stages_json) AND NOT regexp_matches(stages_json, ',\s*\]\s*$') THEN
        CASE WHEN json_type(stages_json) = 'ARRAY'
              AND len([1 FOR kind IN json_type(stages_json, '$[*]') IF kind IS DISTINCT FROM 'OBJECT']) = 0
             THEN json_extract(stages_json, '$[*]') END
    END AS stages, CASE WHEN json_valid(jobs_json) AND NOT regexp_matches(jobs_json, ',\s*\]\s*$') THEN
        CASE WHEN json_type(jobs_json) = 'ARRAY'
              AND len([1 FOR kind IN json_type(jobs_json, '$[*]') IF kind IS DISTINCT FROM 'OBJECT']) = 0
             THEN json_extract(jobs_json, '$[*]') END
    END AS any_jobs
    FROM monitor_dumps
), listings AS (
    SELECT *, CASE WHEN stages IS NOT NULL THEN any_jobs END AS jobs FROM decoded
)
SELECT app_id,
       coalesce(len(stages), 0) AS total_stages,
       coalesce(len([1 FOR stage IN stages IF (stage ->> '$.status') = 'COMPLETE']), 0) AS completed_stages,
       coalesce(list_sum([
           try_cast(stage ->> '$.shuffleReadBytes' AS BIGINT)
           FOR stage IN stages IF json_type(stage, '$.shuffleReadBytes') IN ('BIGINT', 'UBIGINT')
       ]), 0)::DOUBLE / 1048576 AS shuffle_read_mb,
       coalesce(list_sum([
           try_cast(stage ->> '$.shuffleWriteBytes' AS BIGINT)
           FOR stage IN stages IF json_type(stage, '$.shuffleWriteBytes') IN ('BIGINT', 'UBIGINT')
       ]), 0)::DOUBLE / 1048576 AS shuffle_write_mb,
       coalesce(len(jobs), 0) AS total_jobs,
       coalesce(len([1 FOR job IN jobs IF (job ->> '$.status') = 'SUCCEEDED']), 0) AS succeeded_jobs,
       CASE WHEN stages IS NULL THEN 'stages_unreadable' WHEN jobs IS NULL THEN 'jobs_unreadable'
            ELSE 'ok' END AS outcome
FROM listings
