-- The runs and applications whose telemetry is missing or does not fit.
WITH app_runs AS (
    SELECT * FROM mart_runs WHERE app_id IS NOT NULL
)
SELECT 'no_app' AS issue, run_id AS subject FROM mart_runs WHERE app_id IS NULL
UNION (SELECT 'shared_app', run_id FROM app_runs QUALIFY count(*) OVER (PARTITION BY app_id) > 1)
UNION SELECT 'no_spans', run_id FROM mart_runs ANTI JOIN step_spans USING (run_id)
UNION SELECT 'open_span', run_id FROM mart_runs JOIN step_spans USING (run_id) WHERE end_ms IS NULL
UNION SELECT 'no_stages', run_id FROM app_runs ANTI JOIN stage_records USING (app_id)
UNION SELECT 'no_jobs', run_id FROM app_runs ANTI JOIN job_records USING (app_id)
UNION SELECT 'unknown_run', run_id FROM step_spans ANTI JOIN mart_runs USING (run_id)
UNION SELECT 'unknown_app', app_id FROM stage_records ANTI JOIN mart_runs USING (app_id)
UNION SELECT 'unknown_app', app_id FROM job_records ANTI JOIN mart_runs USING (app_id)
