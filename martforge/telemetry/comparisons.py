"""Compare run performance by configuration: node count, mode and data size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    lit,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from martforge.functions.units import BYTES_PER_GIB, BYTES_PER_MIB, seconds, total
from martforge.operators.joins import salted_join
from martforge.operators.ordered import compute_median_bounds, with_position
from martforge.sources.scratch import materialize
from martforge.telemetry.spans import (
    RUN_CONFIG_COLUMNS,
    get_finished_runs,
    compute_step_times,
)

BASELINE_RUNS = 10
MIN_BASELINE_RUNS = 3
SLOW_FACTOR = 1.5

RUNS_PER_BLOCK = 10_000


def compare_settings(runs: DataFrame, spans: DataFrame) -> DataFrame:
    """Summarize the duration, memory usage and speedups of finished runs per configuration.

    ``node_speedup`` is relative to the same configuration on one node, and ``cache_speedup`` to the same
    configuration in plain mode. Each is null if its baseline is missing.
    """
    finished = materialize(
        get_finished_runs(runs, spans).select(
            *RUN_CONFIG_COLUMNS, "run_ms", "memory_used_mb"
        ),
        "finished-runs",
    )
    means = finished.groupBy(*RUN_CONFIG_COLUMNS).agg(
        count("*").alias("runs"),
        seconds(avg("run_ms")).alias("mean_seconds"),
        avg("memory_used_mb").alias("mean_memory_mb"),
    )
    median_bounds = compute_median_bounds(
        finished.groupBy(*RUN_CONFIG_COLUMNS, "run_ms").count(),
        RUN_CONFIG_COLUMNS,
        "run_ms",
        "count",
    )

    def speedup(is_baseline: Column, *partition_cols: str) -> Column:
        baseline = F.max(when(is_baseline, col("mean_seconds"))).over(
            Window.partitionBy(*partition_cols)
        )
        return try_divide(baseline, "mean_seconds")

    return means.join(median_bounds, list(RUN_CONFIG_COLUMNS)).select(
        *RUN_CONFIG_COLUMNS,
        "runs",
        "mean_seconds",
        seconds((col("lower_middle") + col("upper_middle")) / 2).alias(
            "median_seconds"
        ),
        "mean_memory_mb",
        speedup(col("nodes") == 1, "optimized", "multiply").alias("node_speedup"),
        speedup(~col("optimized"), "nodes", "multiply").alias("cache_speedup"),
    )


def load_by_setting(runs: DataFrame, stages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute the mean input size, shuffle volume, task count and job count per run for each configuration.

    Means include only ``measured_runs``: runs whose application has both stage and job records.
    """
    metric_cols = (
        "input_bytes",
        "shuffle_read_bytes",
        "shuffle_write_bytes",
        "num_complete_tasks",
    )
    stage_metrics = stages.groupBy("app_id").agg(
        *(total(name).alias(name) for name in metric_cols)
    )
    app_metrics = stage_metrics.join(
        jobs.groupBy("app_id").agg(count("*").alias("jobs")), "app_id"
    )
    return (
        salted_join(
            runs.select("app_id", *RUN_CONFIG_COLUMNS), app_metrics, ["app_id"], "left"
        )
        .groupBy(*RUN_CONFIG_COLUMNS)
        .agg(
            count("*").alias("runs"),
            count("jobs").alias("measured_runs"),
            (avg("input_bytes") / BYTES_PER_GIB).alias("input_gb"),
            (avg("shuffle_read_bytes") / BYTES_PER_MIB).alias("shuffle_read_mb"),
            (avg("shuffle_write_bytes") / BYTES_PER_MIB).alias("shuffle_write_mb"),
            avg("num_complete_tasks").alias("tasks"),
            avg("jobs").alias("jobs"),
        )
    )


def compare_cache_costs(runs: DataFrame, spans: DataFrame) -> DataFrame:
    """Compare mean step durations in plain and optimized mode, for each node count and data size run in both.

    A step missing from a finished run counts as 0 seconds. Caching breaks even at the first
    step where ``saved_so_far`` becomes positive.
    """
    size_cols = ["nodes", "multiply"]
    is_optimized = col("optimized")
    finished = get_finished_runs(runs, spans).select("run_id", *RUN_CONFIG_COLUMNS)
    run_counts = (
        finished.groupBy(*size_cols)
        .agg(
            count_if(~is_optimized).alias("plain_runs"),
            count_if(is_optimized).alias("optimized_runs"),
        )
        .filter((col("plain_runs") > 0) & (col("optimized_runs") > 0))
    )
    step_sums = (
        salted_join(compute_step_times(spans), finished, ["run_id"])
        .groupBy(*size_cols, "step")
        .agg(
            total(when(~is_optimized, col("step_ms"))).alias("plain_ms"),
            total(when(is_optimized, col("step_ms"))).alias("optimized_ms"),
        )
    )
    return (
        step_sums.join(run_counts, size_cols)
        .select(
            *size_cols,
            "step",
            seconds(col("plain_ms") / col("plain_runs")).alias("plain_seconds"),
            seconds(col("optimized_ms") / col("optimized_runs")).alias(
                "optimized_seconds"
            ),
        )
        .withColumn("saved_seconds", col("plain_seconds") - col("optimized_seconds"))
        .withColumn(
            "saved_so_far",
            F.sum("saved_seconds").over(Window.partitionBy(*size_cols).orderBy("step")),
        )
    )


def flag_slow_runs(
    runs: DataFrame,
    spans: DataFrame,
    baseline_runs: int = BASELINE_RUNS,
    min_baseline_runs: int = MIN_BASELINE_RUNS,
    slow_factor: float = SLOW_FACTOR,
) -> DataFrame:
    """Flag finished runs that are slow relative to the rolling lower median of prior runs of the same configuration.

    Configurations are low-cardinality and may be skewed, so runs are numbered with a distributed sort and split
    into blocks. The last runs of each block are replicated into the next to fill its lookback window.
    """
    finished = get_finished_runs(runs, spans).select(
        "run_id", *RUN_CONFIG_COLUMNS, "started_at", "run_ms"
    )
    position = col("position")
    block_size = max(RUNS_PER_BLOCK, baseline_runs)
    primary_block = floor(position / block_size)
    overlap_block = floor((position + baseline_runs) / block_size)
    blocks = with_position(
        finished, [*RUN_CONFIG_COLUMNS, "started_at", "run_id"]
    ).withColumn("block", explode(sequence(primary_block, overlap_block)))
    lookback_window = (
        Window.partitionBy(*RUN_CONFIG_COLUMNS, "block")
        .orderBy(position)
        .rowsBetween(-baseline_runs, -1)
    )
    runs_with_history = blocks.withColumn(
        "earlier", sort_array(collect_list("run_ms").over(lookback_window))
    )

    prior_run_count = size("earlier")
    baseline_ms = get("earlier", floor((prior_run_count - 1) / 2).cast("int"))
    is_slow = (prior_run_count >= min_baseline_runs) & (
        col("run_ms") > slow_factor * baseline_ms
    )
    return runs_with_history.filter(col("block") == primary_block).select(
        "run_id",
        seconds(col("run_ms")).alias("seconds"),
        prior_run_count.alias("earlier_runs"),
        seconds(baseline_ms).alias("baseline_seconds"),
        coalesce(is_slow, lit(False)).alias("is_slow"),
    )
