"""Attribute stage metrics to the jobs and mart steps that triggered the stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode_outer, inline, lit, struct

from martforge.functions.units import bytes_to_mib, total
from martforge.operators.intervals import range_join, compact_intervals
from martforge.operators.joins import lookup_join, salted_join
from martforge.sources.scratch import materialize, materialize_with_metrics
from martforge.telemetry.spans import compute_run_times

NO_STEP = "(none)"

_MAX_UNCOMPACTED_SPANS = 64
_METRIC_COLUMNS = (
    "stages",
    "num_complete_tasks",
    "input_bytes",
    "shuffle_read_bytes",
    "shuffle_write_bytes",
)


def cost_by_job(jobs: DataFrame, stages: DataFrame) -> DataFrame:
    """Compute each job's task count and shuffle volume from the stages it references.

    Jobs can share stages. Each stage is attributed only to its owner, the lowest job id that references it.
    ``missing_stages`` counts referenced stages that have no stage record.
    """
    stage_key = ["app_id", "stage_id"]
    job_stages = jobs.filter(col("job_id").isNotNull()).select(
        "app_id", "job_id", explode_outer("stage_ids").alias("stage_id")
    )
    owned_stages = (
        job_stages.unionByName(_with_stage_count(stages), allowMissingColumns=True)
        .filter(col("stage_id").isNotNull())
        .groupBy(*stage_key)
        .agg(
            F.min("job_id").alias("job_id"),
            count("job_id").alias("listings"),
            *_sum_metrics(),
        )
        .filter(col("listings") > 0)
    )
    owned_stages = materialize(owned_stages, "owned-stages")
    missing_stages = owned_stages.filter(col("stages") == 0).select(
        *stage_key, "listings"
    )
    linked_stages = lookup_join(
        job_stages.distinct(), missing_stages, stage_key, "left"
    )
    return (
        linked_stages.unionByName(
            owned_stages.drop("stage_id", "listings"), allowMissingColumns=True
        )
        .groupBy("app_id", "job_id")
        .agg(
            count("stage_id").alias("linked_stages"),
            count("stages").alias("owned_stages"),
            count("listings").alias("missing_stages"),
            total("num_complete_tasks").alias("tasks"),
            bytes_to_mib(F.sum("shuffle_read_bytes")).alias("read_mb"),
            bytes_to_mib(F.sum("shuffle_write_bytes")).alias("write_mb"),
        )
    )


def cost_by_step(runs: DataFrame, spans: DataFrame, stages: DataFrame) -> DataFrame:
    """Aggregate each run's stages, tasks and bytes by the step that was active when each stage was submitted.

    If spans overlap, the highest ``seq`` takes precedence. Open spans have no upper bound. Stages outside
    every span are attributed to the step ``(none)``. Stages that were never submitted are excluded.
    """
    run_apps = runs.select("run_id", "app_id")
    submitted = _with_stage_count(stages).filter(col("submitted_ms").isNotNull())
    submissions = materialize(
        submitted.groupBy("app_id", "submitted_ms").agg(*_sum_metrics()),
        "stage-moments",
    )
    app_sums, stats = materialize_with_metrics(
        submissions.groupBy("app_id").agg(*_sum_metrics()), "apps", most=F.max("stages")
    )
    run_spans, intervals = _build_span_intervals(run_apps, spans)
    matched = range_join(
        submissions,
        intervals,
        ["app_id"],
        "submitted_ms",
        "start_ms",
        "end_ms",
        stats["most"],
    )
    span_sums = (
        matched.groupBy("run_id", "submitted_ms", *_METRIC_COLUMNS)
        .agg(F.max("seq").alias("seq"))
        .groupBy("run_id", "seq")
        .agg(*_sum_metrics())
        .join(run_spans, ["run_id", "seq"])
    )

    # Assign each run's totals to NO_STEP, then subtract each span's metrics and add them to that span's step.
    run_sums = salted_join(run_apps, app_sums, ["app_id"]).select(
        "run_id", lit(NO_STEP).alias("step"), *_METRIC_COLUMNS
    )
    negated_metrics = struct(
        lit(NO_STEP).alias("step"),
        *((-col(name)).alias(name) for name in _METRIC_COLUMNS),
    )
    deltas = span_sums.select(
        "run_id", inline(array(negated_metrics, struct("step", *_METRIC_COLUMNS)))
    )
    return (
        run_sums.unionByName(deltas)
        .groupBy("run_id", "step")
        .agg(*_sum_metrics())
        .filter(col("stages") > 0)
        .select(
            "run_id",
            "step",
            "stages",
            col("num_complete_tasks").alias("tasks"),
            bytes_to_mib("input_bytes").alias("input_mb"),
            bytes_to_mib("shuffle_read_bytes").alias("read_mb"),
            bytes_to_mib("shuffle_write_bytes").alias("write_mb"),
        )
    )


def _build_span_intervals(
    run_apps: DataFrame, spans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return distinct spans with their ``app_id``, and intervals with the same attribution but limited overlap."""
    span_counts = run_apps.join(
        compute_run_times(spans).select("run_id", "spans"), "run_id", "right"
    )
    run_spans = salted_join(spans, span_counts, ["run_id"], weight="spans").distinct()
    run_spans, stats = materialize_with_metrics(
        run_spans, "run-spans", most=F.max("spans")
    )
    if (stats["most"] or 0) <= _MAX_UNCOMPACTED_SPANS:
        return run_spans, run_spans
    needs_compaction = col("spans") > _MAX_UNCOMPACTED_SPANS
    compacted = compact_intervals(
        run_spans.filter(needs_compaction),
        ["run_id", "app_id"],
        "start_ms",
        "end_ms",
        "seq",
    )
    return run_spans, compacted.union(
        run_spans.filter(~needs_compaction).select(*compacted.columns)
    )


def _with_stage_count(stages: DataFrame) -> DataFrame:
    return stages.withColumn("stages", lit(1))


def _sum_metrics() -> list[Column]:
    return [total(name).alias(name) for name in _METRIC_COLUMNS]
