-- Each application's job counts.
SELECT app_id, count(*) AS total_jobs, count(*) FILTER (status = 'SUCCEEDED') AS succeeded_jobs
FROM job_records GROUP BY app_id
