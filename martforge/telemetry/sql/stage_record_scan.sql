-- One typed row per element of each readable stage listing.
WITH listed AS (
    SELECT app_id, CASE WHEN json_valid(stages_json) AND NOT regexp_matches(stages_json, ',\s*\]\s*$') THEN
        CASE WHEN json_type(stages_json) = 'ARRAY'
              AND len([1 FOR kind IN json_type(stages_json, '$[*]') IF kind IS DISTINCT FROM 'OBJECT']) = 0
             THEN json_extract(stages_json, '$[*]') END
    END AS items
    FROM monitor_dumps
), elements AS (
    SELECT app_id, (generate_subscripts(items, 1) - 1)::INT AS record_no, unnest(items) AS stage FROM listed
)
SELECT app_id, record_no,
       CASE WHEN json_type(stage, '$.stageId') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(stage ->> '$.stageId' AS BIGINT) END AS stage_id,
       CASE WHEN json_type(stage, '$.attemptId') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(stage ->> '$.attemptId' AS INT) END AS attempt_no,
       stage ->> '$.name' AS stage_name,
       stage ->> '$.status' AS status,
       CASE WHEN json_type(stage, '$.numCompleteTasks') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(stage ->> '$.numCompleteTasks' AS BIGINT) END AS num_complete_tasks,
       CASE WHEN json_type(stage, '$.shuffleReadBytes') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(stage ->> '$.shuffleReadBytes' AS BIGINT) END AS shuffle_read_bytes,
       CASE WHEN json_type(stage, '$.shuffleWriteBytes') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(stage ->> '$.shuffleWriteBytes' AS BIGINT) END AS shuffle_write_bytes
FROM elements
