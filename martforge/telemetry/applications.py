"""Per-application totals and listings of stages and jobs.

Records have no unique key, so duplicates and all attempts are counted. Status values must match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    when,
)

from martforge.functions.units import bytes_to_mib, coalesce_zero
from martforge.sources.findings import report_findings
from martforge.sources.monitor import parse_job_listing, parse_stage_listing
from martforge.sources.scratch import materialize

COMPLETE = "COMPLETE"
SUCCEEDED = "SUCCEEDED"
NO_NAME = "N/A"


def stage_totals(stages: DataFrame) -> DataFrame:
    """Return total and completed stage counts per application, with shuffle volume across all statuses."""
    return stages.groupBy("app_id").agg(
        count("*").alias("total_stages"),
        count_if(col("status") == COMPLETE).alias("completed_stages"),
        bytes_to_mib(F.sum("shuffle_read_bytes")).alias("shuffle_read_mb"),
        bytes_to_mib(F.sum("shuffle_write_bytes")).alias("shuffle_write_mb"),
    )


def job_totals(jobs: DataFrame) -> DataFrame:
    """Return total and successful job counts per application."""
    return jobs.groupBy("app_id").agg(
        count("*").alias("total_jobs"),
        count_if(col("status") == SUCCEEDED).alias("succeeded_jobs"),
    )


def app_totals(stages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return stage and job totals per application, with zeros where one record type is missing.

    Aggregates a union instead of joining two aggregations, so streaming inputs are supported.
    """
    records = stages.withColumn("is_stage", lit(True)).unionByName(
        jobs.withColumn("is_stage", lit(False)), allowMissingColumns=True
    )
    is_stage = col("is_stage")
    status = col("status")
    return records.groupBy("app_id").agg(
        count_if(is_stage).alias("total_stages"),
        count_if(is_stage & (status == COMPLETE)).alias("completed_stages"),
        bytes_to_mib(F.sum("shuffle_read_bytes")).alias("shuffle_read_mb"),
        bytes_to_mib(F.sum("shuffle_write_bytes")).alias("shuffle_write_mb"),
        count_if(~is_stage).alias("total_jobs"),
        count_if(~is_stage & (status == SUCCEEDED)).alias("succeeded_jobs"),
    )


def completed_stages(stages: DataFrame) -> DataFrame:
    """Return completed stages with task counts and shuffle volume, ordered by application and stage id."""
    return (
        stages.filter(col("status") == COMPLETE)
        .select(
            "app_id",
            "stage_id",
            coalesce("stage_name", lit(NO_NAME)).alias("stage_name"),
            col("num_complete_tasks").alias("tasks"),
            bytes_to_mib("shuffle_read_bytes").alias("read_mb"),
            bytes_to_mib("shuffle_write_bytes").alias("write_mb"),
        )
        .orderBy("app_id", coalesce_zero("stage_id"))
    )


def succeeded_jobs(jobs: DataFrame) -> DataFrame:
    """Return successful jobs with stage ids formatted like ``[7, 5, 6]``, ordered by application and job id."""
    stage_ids_str = concat_ws(", ", col("stage_ids").cast("array<string>"))
    return (
        jobs.filter(col("status") == SUCCEEDED)
        .select(
            "app_id",
            "job_id",
            concat(lit("["), stage_ids_str, lit("]")).alias("linked_stages"),
            coalesce("job_name", lit(NO_NAME)).alias("job_name"),
        )
        .orderBy("app_id", coalesce_zero("job_id"))
    )


def summarize_dumps(dumps: DataFrame) -> DataFrame:
    """Compute stage and job totals directly from each application's saved listings, with a parse ``outcome``.

    Listings are parsed in order, stopping with a warning at the first unreadable one:
    ``stages_unreadable`` sets all metrics to 0, while ``jobs_unreadable`` keeps the stage metrics.
    Each application stays in a single row, so no shuffle is needed.
    """
    stages, jobs = col("stages"), col("jobs")
    parsed = dumps.withColumn("stages", parse_stage_listing()).withColumn(
        "jobs", when(stages.isNotNull(), parse_job_listing())
    )
    outcome = (
        when(stages.isNull(), "stages_unreadable")
        .when(jobs.isNull(), "jobs_unreadable")
        .otherwise("ok")
    )
    summaries = parsed.select(
        "app_id",
        _array_size_or_zero(stages).alias("total_stages"),
        _array_size_or_zero(
            F.filter(stages, lambda stage: stage["status"] == COMPLETE)
        ).alias("completed_stages"),
        bytes_to_mib(_array_sum(stages["shuffleReadBytes"])).alias("shuffle_read_mb"),
        bytes_to_mib(_array_sum(stages["shuffleWriteBytes"])).alias("shuffle_write_mb"),
        _array_size_or_zero(jobs).alias("total_jobs"),
        _array_size_or_zero(
            F.filter(jobs, lambda job: job["status"] == SUCCEEDED)
        ).alias("succeeded_jobs"),
        outcome.alias("outcome"),
    )
    summaries = materialize(summaries, "app-summaries")
    report_findings(
        summaries.filter(col("outcome") != "ok").select("app_id", "outcome"),
        "unreadable listing",
    )
    return summaries


def _array_size_or_zero(array_col: Column) -> Column:
    return coalesce_zero(array_size(array_col)).cast("long")


def _array_sum(array_col: Column) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + coalesce_zero(x))
