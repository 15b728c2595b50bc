-- Each application's stage counts and shuffle volume.
SELECT app_id, count(*) AS total_stages, count(*) FILTER (status = 'COMPLETE') AS completed_stages,
       coalesce(sum(shuffle_read_bytes), 0)::DOUBLE / 1048576 AS shuffle_read_mb,
       coalesce(sum(shuffle_write_bytes), 0)::DOUBLE / 1048576 AS shuffle_write_mb
FROM stage_records GROUP BY app_id
