-- All step names in code-point order, with the number of reports that have them.
SELECT step, row_number() OVER (ORDER BY step)::INT AS step_no, count(*) AS runs
FROM (SELECT unnest(map_keys(stages_timing)) AS step FROM run_history)
GROUP BY step ORDER BY step_no
