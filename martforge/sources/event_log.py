"""Write and parse Spark event logs, so telemetry does not require a running monitoring service.

A table of log lines has ``log_id``, ``raw_line`` and a ``line_no`` that increases within each log.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    sha1,
    shiftleft,
    struct,
    substr,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from martforge.functions.csv_text import pushdown_barrier
from martforge.functions.json_text import json_integer, json_integers, json_object
from martforge.functions.units import coalesce_zero
from martforge.session import session_settings
from martforge.sources.files import Folder
from martforge.sources.findings import report_findings
from martforge.sources.line_files import LINES_PER_PART, write_parts
from martforge.sources.scratch import materialize_with_metrics

_KIND_PREFIX = "SparkListener"
_EVENT_WAIT_MS = 10_000
_PART_BITS = 40
# monotonically_increasing_id() stores the row number in this many low-order bits.
_ROW_BITS = 33
_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
_SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui.SparkListenerSQL"
_PLAIN_LOG_SETTINGS = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.includeTaskMetricsAccumulators": "false",
    "spark.eventLog.excludedPatterns": f"{_SQL_EVENT_PREFIX}ExecutionStart,{_SQL_EVENT_PREFIX}AdaptiveExecutionUpdate",
}


@contextmanager
def logging_events(spark: SparkSession, path: str) -> Iterator[None]:
    """Write a Spark event log for the enclosed block, whether or not the session has event logging enabled."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    folder = Folder(spark, path)
    folder.create()
    conf = sc.getConf()
    for key, value in _PLAIN_LOG_SETTINGS.items():
        conf.set(key, value)
    log_uri = jvm.org.apache.hadoop.fs.Path(folder.uri(".")).toUri()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        sc.applicationId(),
        sc.applicationAttemptId(),
        log_uri,
        conf,
        sc.hadoopConfiguration(),
    )

    def drain_listener_bus() -> None:
        """Drain the bus to exclude earlier events and capture the block's last ones. A busy bus may never empty."""
        with suppress(Py4JJavaError):
            sc.listenerBus().waitUntilEmpty(_EVENT_WAIT_MS)

    listener.start()
    drain_listener_bus()
    sc.addSparkListener(listener)
    try:
        yield
        drain_listener_bus()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


def restore_logs(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write a table of log lines to a new folder of JSON Lines files, splitting large logs into part files."""
    write_parts(
        lines.withColumn("part", floor(col("line_no") / lines_per_part)),
        folder,
        "log_id",
    )


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the single-file, rolling or restored logs under ``path``."""

    def extract_from_path(pattern: str) -> Column:
        return nullif(regexp_extract("_metadata.file_path", pattern, 1), lit(""))

    restored_id = extract_from_path(r"/log_id=(-?[0-9]+)/part=[^/]+/[^/]+$").cast(
        "long"
    )
    name_hash = xxhash64(extract_from_path(r"/(?:events_[0-9]+_)?([^/.]+)[^/]*$"))
    part_no = coalesce_zero(
        extract_from_path(r"/(?:part=|events_)(-?[0-9]+)[/_][^/]+$").cast("long")
    )
    # A task reads fewer lines than a split has bytes, so line numbers do not overlap across a file's splits.
    position_in_part = col(
        "_metadata.file_block_start"
    ) + monotonically_increasing_id() % (1 << _ROW_BITS)
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        coalesce(restored_id, name_hash).alias("log_id"),
        (shiftleft(part_no, _PART_BITS) + position_in_part).alias("line_no"),
        col("value").alias("raw_line"),
    )


def decode_events(
    lines: DataFrame, kinds: Sequence[str], fields: Sequence[str], distinct: bool = True
) -> DataFrame:
    """Parse and materialize events of the given ``kinds`` as ``log_id``, ``line_no``, ``kind`` and the ``fields``.

    With ``distinct``, lines are deduplicated per log, keeping the first occurrence. Lines that are not well-formed
    JSON objects are reported. Missing or wrongly typed values become null, or 0 for byte counts.
    """
    event, kind = col("event"), col("kind")
    name = _get_string(event, "Event")
    matched_kind = when(
        name.isin([_KIND_PREFIX + kind for kind in kinds]),
        substr(name, lit(len(_KIND_PREFIX) + 1)),
    )
    field_exprs = _extract_fields(event, kind)
    events = (
        lines.select("*", pushdown_barrier(json_object(col("raw_line")).alias("event")))
        .withColumn("kind", matched_kind)
        .filter(event.isNull() | kind.isNotNull())
        .withColumns({field: field_exprs[field] for field in fields})
    )
    if distinct:
        dedup_key = when(kind.isNull(), col("line_no").cast("string")).otherwise(
            sha1("raw_line")
        )
        events = events.groupBy("log_id", dedup_key, kind, *fields).agg(
            F.min("line_no").alias("line_no")
        )
    with session_settings(lines.sparkSession, _ALLOW_DUPLICATE_KEYS_SETTINGS):
        events = events.select("log_id", "line_no", kind, *fields)
        events, metrics = materialize_with_metrics(
            events, "log-events", unreadable=count_if(kind.isNull())
        )
    if metrics["unreadable"]:
        malformed_counts = (
            events.filter(kind.isNull())
            .groupBy("log_id")
            .agg(count("*").alias("lines"))
        )
        report_findings(malformed_counts, "unreadable event log lines")
    return events.filter(kind.isNotNull())


def _extract_fields(event: Column, kind: Column) -> dict[str, Column]:
    """Map each field name to the expression that extracts it from Spark's event JSON."""
    task, metrics, block = (
        _get_field(event, name)
        for name in ("Task Info", "Task Metrics", "Block Updated Info")
    )

    def get_byte_count(value: Column, *path: str) -> Column:
        return coalesce_zero(_get_integer(value, *path))

    def get_array(name: str) -> Column:
        return _get_field(event, name).try_cast("array<variant>")

    def parse_stage_info(info: Column) -> Column:
        return struct(
            _get_integer(info, "Stage ID").alias("stage_id"),
            _get_integer(info, "Stage Attempt ID").try_cast("int").alias("attempt_no"),
            _get_string(info, "Stage Name").alias("stage_name"),
            _get_integer(info, "Submission Time").alias("submitted_ms"),
            _get_string(info, "Failure Reason").isNotNull().alias("has_failure"),
        )

    stage_infos = when(kind == "JobStart", get_array("Stage Infos")).when(
        kind.startswith("Stage"), array(_get_field(event, "Stage Info"))
    )
    executor = when(kind == "TaskEnd", task).when(
        kind == "BlockUpdated", _get_field(block, "Block Manager ID")
    )
    return {
        "app_id": _get_string(event, "App ID"),
        "executor_id": _get_string(executor.otherwise(event), "Executor ID"),
        "cores": _get_integer(event, "Executor Info", "Total Cores").try_cast("int"),
        "job_id": _get_integer(event, "Job ID"),
        "job_result": _get_string(event, "Job Result", "Result"),
        "submitted_ms": _get_integer(event, "Submission Time"),
        "completed_ms": _get_integer(event, "Completion Time"),
        "stage_ids": json_integers(get_array("Stage IDs")),
        "stages": transform(stage_infos, parse_stage_info),
        "stage_id": _get_integer(event, "Stage ID"),
        "attempt_no": _get_integer(event, "Stage Attempt ID").try_cast("int"),
        "succeeded": _get_string(event, "Task End Reason", "Reason").eqNullSafe(
            "Success"
        ),
        "launch_ms": _get_integer(task, "Launch Time"),
        "finish_ms": _get_integer(task, "Finish Time"),
        "run_ms": _get_integer(metrics, "Executor Run Time"),
        "input_bytes": get_byte_count(metrics, "Input Metrics", "Bytes Read"),
        "shuffle_read_bytes": get_byte_count(
            metrics, "Shuffle Read Metrics", "Remote Bytes Read"
        )
        + get_byte_count(metrics, "Shuffle Read Metrics", "Local Bytes Read"),
        "shuffle_write_bytes": get_byte_count(
            metrics, "Shuffle Write Metrics", "Shuffle Bytes Written"
        ),
        "block_id": _get_string(block, "Block ID"),
        "memory_bytes": get_byte_count(block, "Memory Size"),
        "disk_bytes": get_byte_count(block, "Disk Size"),
    }


def _get_field(value: Column, *path: str, as_type: str = "variant") -> Column:
    return try_variant_get(
        value, "$" + "".join(f"['{name}']" for name in path), as_type
    )


def _get_string(value: Column, *path: str) -> Column:
    return _get_field(value, *path, as_type="string")


def _get_integer(value: Column, *path: str) -> Column:
    return json_integer(_get_field(value, *path))
