-- One row per run and one column of seconds per standard step.
SELECT run_id, experiment,
       coalesce(stages_timing['0_load_data'], 0) AS "0_load_data",
       coalesce(stages_timing['0_optimization_overhead'], 0) AS "0_optimization_overhead",
       coalesce(stages_timing['1_category_baseline'], 0) AS "1_category_baseline",
       coalesce(stages_timing['2_user_profiling'], 0) AS "2_user_profiling",
       coalesce(stages_timing['3_whale_products'], 0) AS "3_whale_products",
       coalesce(stages_timing['4_window_ranking'], 0) AS "4_window_ranking",
       coalesce(stages_timing['5_final_aggregation'], 0) AS "5_final_aggregation"
FROM run_history
