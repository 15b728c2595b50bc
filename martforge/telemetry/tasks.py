"""Compute cluster utilization metrics from the task and block events in a table of event log lines.

The input can be heavily skewed toward one log, so running sums and medians never sort a whole log in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    stack,
    try_divide,
    when,
)

from martforge.functions.units import bytes_to_mib, coalesce_zero, seconds, total
from martforge.operators.joins import salted_join
from martforge.operators.ordered import compute_median_bounds, with_running_aggregates
from martforge.sources.event_log import decode_events
from martforge.sources.scratch import materialize

STRAGGLER_FACTOR = 1.5
LINES_PER_SLICE = 100_000
MILLISECONDS_PER_SLICE = 600_000

_STORAGE_TYPES = ("memory", "disk")


def compute_executor_load(lines: DataFrame) -> DataFrame:
    """Aggregate tasks, run time and bytes per executor, including idle ones. ``load_ratio`` is 1 for average load."""
    io_metrics = ("input", "shuffle_read", "shuffle_write")
    fields = [
        "executor_id",
        "cores",
        "succeeded",
        "run_ms",
        *(f"{name}_bytes" for name in io_metrics),
    ]
    is_task = col("kind") == "TaskEnd"
    run_ms = col("run_ms")
    return (
        decode_events(lines, ["ExecutorAdded", "TaskEnd"], fields)
        .dropna(subset="executor_id")
        .groupBy("log_id", "executor_id")
        .agg(
            min_by("cores", when(~is_task, col("line_no"))).alias("cores"),
            count_if(is_task).alias("tasks"),
            count_if(is_task & ~col("succeeded")).alias("failed_tasks"),
            total(when(is_task, run_ms)).alias("run_ms"),
            *(
                bytes_to_mib(F.sum(when(is_task, col(f"{name}_bytes")))).alias(
                    f"{name}_mb"
                )
                for name in io_metrics
            ),
        )
        .withColumn(
            "load_ratio",
            try_divide(run_ms, avg(run_ms).over(Window.partitionBy("log_id"))),
        )
        .withColumn("run_ms", seconds(run_ms))
        .withColumnRenamed("run_ms", "run_seconds")
    )


def compute_run_parallelism(lines: DataFrame) -> DataFrame:
    """Compute how long each run had zero, one or multiple active tasks. Back-to-back tasks are not concurrent."""
    time_ms = col("at")
    delta = col("change")
    active = col("level")
    tasks = decode_events(lines, ["TaskEnd"], ["launch_ms", "finish_ms"]).filter(
        col("finish_ms") > col("launch_ms")
    )
    endpoints = stack(lit(2), "launch_ms", lit(1), "finish_ms", lit(-1)).alias(
        "at", "change"
    )
    timeline = (
        tasks.select("log_id", endpoints)
        .groupBy("log_id", time_ms)
        .agg(F.sum(delta).alias("change"), count_if(delta > 0).alias("launches"))
    )

    def integrate(before: Column, after: Column) -> Column:
        """Integrate a step function that starts and ends at 0: each increment subtracts its timestamp."""
        return F.sum(
            time_ms.cast("decimal(20, 0)") * (before - after).cast("int")
        ).cast("long")

    def compute_active_ms(min_tasks: int) -> Column:
        return integrate(
            (active - delta >= min_tasks).cast("int"), (active >= min_tasks).cast("int")
        )

    span_ms = F.max(time_ms) - F.min(time_ms)
    task_ms = integrate(active - delta, active)
    return (
        with_running_aggregates(
            timeline,
            ["log_id"],
            time_ms,
            floor(time_ms / MILLISECONDS_PER_SLICE),
            F.sum,
            {"level": delta},
        )
        .groupBy("log_id")
        .agg(
            F.sum("launches").alias("tasks"),
            seconds(task_ms).alias("task_seconds"),
            seconds(span_ms).alias("span_seconds"),
            seconds(span_ms - compute_active_ms(1)).alias("idle_seconds"),
            seconds(compute_active_ms(1) - compute_active_ms(2)).alias(
                "serial_seconds"
            ),
            seconds(compute_active_ms(2)).alias("parallel_seconds"),
            F.max(active).alias("peak_tasks"),
            (task_ms / span_ms).alias("mean_tasks"),
        )
    )


def find_stage_stragglers(
    lines: DataFrame, factor: float = STRAGGLER_FACTOR
) -> DataFrame:
    """Count the successful tasks in each stage attempt that exceed ``factor`` times its lower median run time.

    ``slowest_bytes_ratio`` is the slowest task's bytes read divided by the mean. Values well above 1 indicate data skew.
    """
    stage_keys = ["log_id", "stage_id", "attempt_no"]
    run_ms = col("run_ms")
    fields = [
        "stage_id",
        "attempt_no",
        "succeeded",
        "run_ms",
        "input_bytes",
        "shuffle_read_bytes",
    ]
    bytes_read = col("input_bytes") + col("shuffle_read_bytes")
    run_time_histogram = (
        decode_events(lines, ["TaskEnd"], fields)
        .filter("succeeded")
        .dropna()
        .groupBy(*stage_keys, run_ms)
        .agg(
            count("*").alias("tasks"),
            F.sum(bytes_read).alias("bytes"),
            F.max(bytes_read).alias("most_bytes"),
        )
    )
    medians = compute_median_bounds(run_time_histogram, stage_keys, "run_ms", "tasks")
    slowest_bytes = max_by("most_bytes", run_ms)
    return (
        salted_join(run_time_histogram, medians, stage_keys)
        .groupBy(*stage_keys)
        .agg(
            F.sum("tasks").alias("tasks"),
            F.min("lower_middle").alias("median_ms"),
            F.max(run_ms).alias("max_ms"),
            total(when(run_ms > factor * col("lower_middle"), col("tasks"))).alias(
                "stragglers"
            ),
            try_divide(slowest_bytes, F.sum("bytes") / F.sum("tasks")).alias(
                "slowest_bytes_ratio"
            ),
        )
    )


def compute_cache_footprint(lines: DataFrame) -> DataFrame:
    """Compute the peak and final memory and disk usage of each run's cached blocks.

    An update overwrites the sizes of one executor's block replica, and removing an executor drops all its replicas.
    Identical lines are not deduplicated, because a block may be evicted and cached again.
    """
    fields = ["executor_id", "block_id", *(f"{tier}_bytes" for tier in _STORAGE_TYPES)]
    events = decode_events(
        lines, ["BlockUpdated", "ExecutorRemoved"], fields, distinct=False
    )
    is_removal = col("kind") == "ExecutorRemoved"
    line_no = col("line_no")
    events = events.dropna(subset="executor_id").filter(
        is_removal | col("block_id").startswith("rdd_")
    )

    sum_cols = {f"{tier}_held": col(tier) for tier in _STORAGE_TYPES}
    usage = with_running_aggregates(
        _compute_size_deltas(events, is_removal),
        ["log_id"],
        line_no,
        _line_bucket(),
        F.sum,
        sum_cols,
    )
    footprints = usage.groupBy("log_id").agg(
        count_distinct("block_id").alias("blocks"),
        *(
            bytes_to_mib(greatest(F.max(f"{tier}_held"), lit(0))).alias(
                f"peak_{tier}_mb"
            )
            for tier in _STORAGE_TYPES
        ),
        *(
            bytes_to_mib(F.sum(tier)).alias(f"final_{tier}_mb")
            for tier in _STORAGE_TYPES
        ),
    )
    return (
        lines.select("log_id")
        .distinct()
        .join(footprints, "log_id", "left")
        .fillna(0, footprints.columns[1:])
    )


def _compute_size_deltas(events: DataFrame, is_removal: Column) -> DataFrame:
    """Compute each event's change in cache size. A removal ends the executor's ``life`` and subtracts its usage."""
    executor_keys = ["log_id", "executor_id"]
    removal_flag = is_removal.cast("int")
    events = with_running_aggregates(
        events,
        executor_keys,
        col("line_no"),
        _line_bucket(),
        F.sum,
        {"removals": removal_flag},
    )
    events = events.withColumn("life", col("removals") - removal_flag)
    replica_window = Window.partitionBy(*executor_keys, "life", "block_id").orderBy(
        "line_no"
    )
    updates = events.filter(~is_removal).withColumns(
        {
            tier: col(f"{tier}_bytes")
            - coalesce_zero(lag(f"{tier}_bytes").over(replica_window))
            for tier in _STORAGE_TYPES
        }
    )
    removal_deltas = updates.groupBy(*executor_keys, "life").agg(
        *((-F.sum(tier)).alias(tier) for tier in _STORAGE_TYPES)
    )
    removals = (
        events.filter(is_removal)
        .drop("block_id")
        .join(removal_deltas, [*executor_keys, "life"])
    )
    deltas = updates.unionByName(removals, allowMissingColumns=True)
    return materialize(
        deltas.select("log_id", "line_no", "block_id", *_STORAGE_TYPES), "size-changes"
    )


def _line_bucket() -> Column:
    return floor(col("line_no") / LINES_PER_SLICE)
