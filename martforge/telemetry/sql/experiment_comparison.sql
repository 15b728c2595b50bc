-- Time, memory and speed-ups of the finished runs of each setting.
WITH finished AS (
    SELECT * FROM mart_runs JOIN (
        SELECT run_id, max(end_ms) - min(start_ms) AS run_ms
        FROM step_spans GROUP BY run_id HAVING count(end_ms) = count(*)
    ) USING (run_id)
), settings AS (
    SELECT nodes, optimized, multiply, count(*) AS runs, avg(run_ms) / 1000 AS mean_seconds,
           median(run_ms::DOUBLE) / 1000 AS median_seconds, avg(memory_used_mb) AS mean_memory_mb
    FROM finished GROUP BY ALL
)
SELECT this.*,
       one_node.mean_seconds / nullif(this.mean_seconds, 0) AS node_speedup,
       plain.mean_seconds / nullif(this.mean_seconds, 0) AS cache_speedup
FROM settings AS this
LEFT JOIN settings AS one_node
       ON one_node.nodes = 1 AND one_node.optimized = this.optimized AND one_node.multiply = this.multiply
LEFT JOIN settings AS plain
       ON NOT plain.optimized AND plain.nodes = this.nodes AND plain.multiply = this.multiply
