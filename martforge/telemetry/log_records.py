"""Reconstruct stage and job records from Spark event logs, in the same format as the monitor listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from martforge.functions.units import bytes_to_mib, total
from martforge.operators.joins import lookup_join, salted_join
from martforge.sources.event_log import decode_events, read_log_lines

_EVENT_KINDS = (
    "ApplicationStart",
    "JobStart",
    "JobEnd",
    "StageSubmitted",
    "StageCompleted",
    "TaskEnd",
)
_METRIC_COLUMNS = ("input_bytes", "shuffle_read_bytes", "shuffle_write_bytes")
_JOB_FIELDS = (
    "job_id",
    "job_result",
    "submitted_ms",
    "completed_ms",
    "stage_ids",
    "stages",
)
_TASK_FIELDS = ("stage_id", "attempt_no", "succeeded", *_METRIC_COLUMNS)
_STAGE_INFO_TYPE = (
    "struct<`Stage ID`: bigint, `Stage Attempt ID`: int, `Failure Reason`: string>"
)
_TOTALS_INPUT_SCHEMA = f"""
    Event string, `Stage Info` {_STAGE_INFO_TYPE}, `Stage Infos` array<{_STAGE_INFO_TYPE}>,
    `Task Metrics` struct<
        `Shuffle Read Metrics`: struct<`Remote Bytes Read`: bigint, `Local Bytes Read`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>
    >
"""


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events needed to build stage and job records from the logs under ``path``."""
    return decode_events(
        read_log_lines(spark, path),
        _EVENT_KINDS,
        ["app_id", *_JOB_FIELDS, *_TASK_FIELDS],
    )


def log_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with a log's job, stage attempt and completed attempt counts, and shuffle read/write in MiB.

    Totals are computed in a single scan with a narrow schema, so the log must be unmodified, with no duplicate lines.
    """
    kind = col("Event")
    metrics = col("Task Metrics")
    reads = metrics["Shuffle Read Metrics"]
    writes = metrics["Shuffle Write Metrics"]
    stage = posexplode_outer(coalesce("Stage Infos", array("Stage Info"))).alias(
        "place", "stage"
    )
    is_completed = (kind == "SparkListenerStageCompleted") & col(
        "stage.Failure Reason"
    ).isNull()
    exploded_events = spark.read.json(path, _TOTALS_INPUT_SCHEMA).select("*", stage)
    return exploded_events.agg(
        count_if(
            (kind == "SparkListenerJobStart") & (coalesce("place", lit(0)) == 0)
        ).alias("total_jobs"),
        count_distinct("stage.Stage ID", "stage.Stage Attempt ID").alias(
            "total_stages"
        ),
        count_if(is_completed).alias("completed_stages"),
        bytes_to_mib(
            F.sum(reads["Remote Bytes Read"] + reads["Local Bytes Read"])
        ).alias("shuffle_read_mb"),
        bytes_to_mib(F.sum(writes["Shuffle Bytes Written"])).alias("shuffle_write_mb"),
    )


def stage_records(events: DataFrame) -> DataFrame:
    """Return the rows of :func:`extract_stage_attempts` with the first ``app_id`` in each log."""
    return _with_app_ids(extract_stage_attempts(events), events)


def job_records(events: DataFrame) -> DataFrame:
    """Return the rows of :func:`extract_started_jobs` with the first ``app_id`` in each log."""
    return _with_app_ids(extract_started_jobs(events), events)


def extract_stage_attempts(events: DataFrame) -> DataFrame:
    """Return one row per log and stage attempt referenced by a job or stage event, with aggregated task metrics.

    An attempt that was never submitted is ``PENDING`` until a job that references it ends, and then ``SKIPPED``.
    Byte totals include failed and late tasks, since they incur the same cost.
    """
    kind = col("kind")
    key_cols = ["log_id", "stage_id", "attempt_no"]
    stage_refs = events.select(
        "log_id",
        "line_no",
        kind,
        "job_id",
        posexplode("stages").alias("place", "stage"),
    )
    ended_jobs = (
        events.filter(kind == "JobEnd")
        .select("log_id", "job_id", lit(True).alias("job_ended"))
        .distinct()
    )
    stage_refs = salted_join(
        stage_refs.select("*", "stage.*").drop("stage"),
        ended_jobs,
        ["log_id", "job_id"],
        "left",
    )
    tasks = events.filter(kind == "TaskEnd").select("log_id", kind, *_TASK_FIELDS)

    def first_non_null(name: str) -> Column:
        return min_by(
            name, when(col(name).isNotNull(), struct("line_no", "place"))
        ).alias(name)

    status = (
        when(bool_or((kind == "StageCompleted") & col("has_failure")), "FAILED")
        .when(bool_or(kind == "StageCompleted"), "COMPLETE")
        .when(bool_or(kind == "StageSubmitted"), "ACTIVE")
        .when(bool_or("job_ended"), "SKIPPED")
        .when(bool_or(kind == "JobStart"), "PENDING")
    )
    return (
        stage_refs.unionByName(tasks, allowMissingColumns=True)
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            first_non_null("stage_name"),
            status.alias("status"),
            count_if("succeeded").alias("num_complete_tasks"),
            *(total(name).alias(name) for name in _METRIC_COLUMNS),
            first_non_null("submitted_ms"),
        )
        .filter(col("status").isNotNull())
    )


def extract_started_jobs(events: DataFrame) -> DataFrame:
    """Return one row per log and started job, built from its first start and end events and named after its last stage."""
    kind = col("kind")

    def first_event(event_kind: str) -> Column:
        return min_by(struct(*_JOB_FIELDS), when(kind == event_kind, col("line_no")))

    stages, end = col("start.stages"), col("end")
    last_stage = get(
        stages,
        array_position(stages["stage_id"], array_max(stages["stage_id"])).cast("int")
        - 1,
    )
    status = (
        when(end.isNull(), "RUNNING")
        .when(end["job_result"] == "JobSucceeded", "SUCCEEDED")
        .otherwise("FAILED")
    )
    return (
        events.filter(kind.isin("JobStart", "JobEnd") & col("job_id").isNotNull())
        .groupBy("log_id", "job_id")
        .agg(first_event("JobStart").alias("start"), first_event("JobEnd").alias("end"))
        .filter(col("start").isNotNull())
        .select(
            "log_id",
            "job_id",
            last_stage["stage_name"].alias("job_name"),
            status.alias("status"),
            "start.stage_ids",
            "start.submitted_ms",
            "end.completed_ms",
        )
    )


def _with_app_ids(records: DataFrame, events: DataFrame) -> DataFrame:
    app_starts = events.filter(col("kind") == "ApplicationStart")
    app_ids = app_starts.groupBy("log_id").agg(
        min_by("app_id", "line_no").alias("app_id")
    )
    return lookup_join(records, app_ids, ["log_id"], "left").select(
        "log_id", "app_id", *records.columns[1:]
    )
