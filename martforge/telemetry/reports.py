"""Build nested run reports and flattened views of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    size,
    sort_array,
    struct,
)

from martforge.functions.units import (
    experiment_label,
    coalesce_zero,
    seconds,
    two_places,
)
from martforge.operators.joins import salted_join
from martforge.telemetry.applications import app_totals
from martforge.telemetry.spans import compute_run_times, compute_step_times

_FLAT_REPORT_COLUMNS = (
    "experiment",
    "execution_time_sec",
    "memory_used_mb",
    "spark_api_metrics.*",
)


def build_reports(
    runs: DataFrame, spans: DataFrame, stages: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Build one report per registered run from its config, spans and application records.

    Missing metrics default to 0, and values are rounded to two decimal places. Runs that share an application
    each report the totals for the whole application.
    """
    step_seconds = struct("step", two_places(seconds(col("step_ms"))))
    # Collect one entry per distinct step name, since the report stores the timings as a single map value.
    timings = (
        compute_step_times(spans)
        .groupBy("run_id")
        .agg(sort_array(collect_list(step_seconds)).alias("timings"))
    )
    run_metrics = (
        salted_join(runs, app_totals(stages, jobs), ["app_id"], "left")
        .join(compute_run_times(spans), "run_id", "left")
        .join(timings, "run_id", "left")
    )
    return run_metrics.select(
        "run_id",
        experiment_label(col("nodes"), col("optimized")).alias("experiment"),
        two_places(seconds(col("run_ms"))).alias("execution_time_sec"),
        two_places("memory_used_mb").alias("memory_used_mb"),
        struct(
            coalesce_zero("total_jobs").alias("jobs_count"),
            coalesce_zero("total_stages").alias("stages_count"),
            coalesce_zero("completed_stages").alias("stages_completed"),
            two_places("shuffle_read_mb").alias("shuffle_read_mb"),
            two_places("shuffle_write_mb").alias("shuffle_write_mb"),
        ).alias("spark_api_metrics"),
        coalesce(
            map_from_entries("timings"), create_map().cast("map<string, double>")
        ).alias("stages_timing"),
    )


def with_step_lists(reports: DataFrame, *id_cols: str) -> DataFrame:
    """Flatten reports, splitting the timings into two parallel arrays sorted by step name in code-point order."""
    timings = coalesce(sort_array(map_entries("stages_timing")), array())
    return reports.select(
        *id_cols,
        *_FLAT_REPORT_COLUMNS,
        timings["key"].alias("step_names"),
        timings["value"].alias("step_seconds"),
    )


def with_step_totals(reports: DataFrame, *id_cols: str) -> DataFrame:
    """Flatten reports, aggregating the non-null timings into a count and a sum."""
    durations = coalesce(array_compact(map_values("stages_timing")), array())
    return reports.select(
        *id_cols,
        *_FLAT_REPORT_COLUMNS,
        size(durations).alias("timed_steps"),
        aggregate(durations, lit(0.0), lambda acc, x: acc + x).alias("timed_seconds"),
    )
