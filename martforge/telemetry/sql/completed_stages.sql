-- The completed stages with their tasks and shuffle volume.
SELECT app_id, stage_id, coalesce(stage_name, 'N/A') AS stage_name, num_complete_tasks AS tasks,
       coalesce(shuffle_read_bytes, 0) / 1048576 AS read_mb, coalesce(shuffle_write_bytes, 0) / 1048576 AS write_mb
FROM stage_records WHERE status = 'COMPLETE'
ORDER BY app_id, coalesce(stage_id, 0)
