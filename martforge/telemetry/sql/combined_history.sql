-- The typed reports and those of the readable history files, none merged.
WITH listed AS (
    SELECT file_path, CASE WHEN json_valid(file_text) AND NOT regexp_matches(file_text, ',\s*\]\s*$') THEN
        CASE WHEN json_type(file_text) = 'ARRAY'
              AND len([1 FOR kind IN json_type(file_text, '$[*]') IF kind IS DISTINCT FROM 'OBJECT']) = 0
             THEN json_extract(file_text, '$[*]') END
    END AS items
    FROM report_files
), elements AS (
    SELECT file_path, (generate_subscripts(items, 1) - 1)::INT AS run_no, unnest(items) AS report FROM listed
), reports AS (
    SELECT file_path, run_no, report ->> '$.experiment' AS experiment,
           CASE WHEN json_type(report, '$.execution_time_sec') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(report ->> '$.execution_time_sec' AS DOUBLE) END AS execution_time_sec,
           CASE WHEN json_type(report, '$.memory_used_mb') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(report ->> '$.memory_used_mb' AS DOUBLE) END AS memory_used_mb,
           CASE WHEN json_type(report, '$.spark_api_metrics.jobs_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND try_cast(report ->> '$.spark_api_metrics.jobs_count' AS DOUBLE) % 1 = 0
                THEN try_cast(report ->> '$.spark_api_metrics.jobs_count' AS BIGINT) END AS jobs_count,
           CASE WHEN json_type(report, '$.spark_api_metrics.stages_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND try_cast(report ->> '$.spark_api_metrics.stages_count' AS DOUBLE) % 1 = 0
                THEN try_cast(report ->> '$.spark_api_metrics.stages_count' AS BIGINT) END AS stages_count,
           CASE WHEN json_type(report, '$.spark_api_metrics.stages_completed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND try_cast(report ->> '$.spark_api_metrics.stages_completed' AS DOUBLE) % 1 = 0
                THEN try_cast(report ->> '$.spark_api_metrics.stages_completed' AS BIGINT) END AS stages_completed,
           CASE WHEN json_type(report, '$.spark_api_metrics.shuffle_read_mb') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(report ->> '$.spark_api_metrics.shuffle_read_mb' AS DOUBLE) END AS shuffle_read_mb,
           CASE WHEN json_type(report, '$.spark_api_metrics.shuffle_write_mb') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(report ->> '$.spark_api_metrics.shuffle_write_mb' AS DOUBLE) END AS shuffle_write_mb
    FROM elements
), timings AS (
    SELECT file_path, run_no, entry.key AS step,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(entry.value AS DOUBLE) END AS seconds
    FROM elements, json_each(report, '$.stages_timing') AS entry
    WHERE json_type(report, '$.stages_timing') = 'OBJECT'
), sums AS (
    SELECT file_path, run_no, count(seconds) AS steps, sum(seconds) AS seconds FROM timings GROUP BY ALL
)
SELECT run_id, experiment, execution_time_sec, memory_used_mb, spark_api_metrics.*,
       coalesce(list_count(map_values(stages_timing)), 0)::INT AS timed_steps,
       coalesce(list_sum(map_values(stages_timing)), 0) AS timed_seconds
FROM run_history
UNION ALL
SELECT NULL, reports.* EXCLUDE (file_path, run_no), coalesce(steps, 0)::INT, coalesce(seconds, 0)
FROM reports LEFT JOIN sums USING (file_path, run_no)
