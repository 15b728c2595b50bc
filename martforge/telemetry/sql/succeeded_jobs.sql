-- The successful jobs with their stage ids as text.
SELECT app_id, job_id, '[' || coalesce(array_to_string(stage_ids, ', '), '') || ']' AS linked_stages,
       coalesce(job_name, 'N/A') AS job_name
FROM job_records WHERE status = 'SUCCEEDED'
ORDER BY app_id, coalesce(job_id, 0)
