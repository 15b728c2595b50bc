"""Read and write run reports as nested JSON, in two formats.

A *history file* is a single JSON array of reports written by one machine. The *shared history* is an
append-only directory of JSON Lines files that supports concurrent writers.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, posexplode_outer

from martforge.functions.json_text import (
    json_number_map,
    json_whole_number,
    parse_object_array,
)
from martforge.sources.files import Folder
from martforge.sources.findings import report_findings
from martforge.sources.scratch import materialize
from martforge.sources.tables import API_METRICS_TYPE, SCHEMAS, create_small_table

REPORT_SCHEMA = SCHEMAS["run_history"]
# Reports in a history file have no ID, so these columns form their composite key.
FILE_RUN_KEY = ("file_path", "run_no")
REPORT_FIELDS = (
    "experiment",
    "execution_time_sec",
    "memory_used_mb",
    "spark_api_metrics",
    "stages_timing",
)

_COUNT_FIELDS = ("jobs_count", "stages_count", "stages_completed")
_REPORT_JSON_FIELDS = (
    "experiment: string, execution_time_sec: double, memory_used_mb: double,"
    f" spark_api_metrics: {API_METRICS_TYPE.replace('bigint', 'variant')}, stages_timing: map<string, variant>"
)
_APPEND_PREFIX = "reports-"


class CorruptHistoryError(ValueError):
    """Raised when a history file is neither empty nor a well-formed JSON array of objects."""


def read_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``*.json`` files under ``path`` as ``file_path`` and ``file_text``. A missing path yields no rows."""

    def read() -> DataFrame:
        raw_df = spark.read.text(
            path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
        )
        return raw_df.select(
            col("_metadata.file_path"), col("value").alias("file_text")
        )

    return _empty_if_missing(spark, read, SCHEMAS["report_files"])


def decode_reports(files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse history files into one row per report, keyed by ``file_path`` and ``run_no`` (zero-based index).

    Missing or wrongly typed values become null. Empty files yield no rows. Corrupt files are reported
    and skipped entirely, including any valid leading reports; with ``strict`` they raise an error.
    """
    metrics = col("spark_api_metrics")
    for name in _COUNT_FIELDS:
        metrics = metrics.withField(
            name, json_whole_number(col("spark_api_metrics")[name])
        )
    reports = (
        files.filter(col("file_text") != "")
        .select(
            "file_path",
            parse_object_array(col("file_text"), _REPORT_JSON_FIELDS).alias("reports"),
        )
        .withColumn("corrupt", col("reports").isNull())
        .select(
            "file_path",
            "corrupt",
            posexplode_outer("reports").alias("run_no", "report"),
        )
        .select("file_path", "corrupt", "run_no", "report.*")
        .withColumns(
            {
                "spark_api_metrics": metrics,
                "stages_timing": json_number_map(col("stages_timing")),
            }
        )
    )
    reports = materialize(reports, "reports")
    findings = report_findings(
        reports.filter("corrupt").select("file_path"), "corrupt history file"
    )
    if findings and strict:
        raise CorruptHistoryError(findings)
    return reports.filter(col("run_no").isNotNull()).drop("corrupt")


def read_reports(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read and parse the history files under ``path``. A missing or empty path yields no rows."""
    return decode_reports(read_history_files(spark, path), strict)


def append_reports(reports: DataFrame, history_dir: str) -> DataFrame:
    """Append reports to the shared history, creating it if needed, and return the written rows.

    Existing data is never merged or overwritten. Reports are staged in a unique hidden directory and
    then renamed, so concurrent runs do not conflict and an interrupted run publishes nothing.
    """
    run_id = (
        col("run_id")
        if "run_id" in reports.columns
        else lit(None).cast("string").alias("run_id")
    )
    name = f"{_APPEND_PREFIX}{uuid4().hex}"
    reports.select(run_id, *REPORT_FIELDS).write.json(f"{history_dir}/_{name}")
    Folder(reports.sparkSession, history_dir).rename(f"_{name}", name)
    return read_history(reports.sparkSession, f"{history_dir}/{name}", strict=True)


def read_history(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read all reports from the shared history. A missing path yields no rows.

    Corrupt records are reported and skipped. With ``strict`` they fail the read instead.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, columnNameOfCorruptRecord="damaged"
    )
    if strict:
        return _empty_if_missing(
            spark,
            lambda: reader.json(path, REPORT_SCHEMA, mode="FAILFAST"),
            REPORT_SCHEMA,
        )

    def read() -> DataFrame:
        lines = reader.json(path, f"{REPORT_SCHEMA}, damaged string").select(
            "*", "_metadata.file_path"
        )
        lines = materialize(lines, "history")
        corrupt_df = (
            lines.filter(col("damaged").isNotNull())
            .groupBy("file_path")
            .agg(count("*").alias("lines"))
        )
        report_findings(corrupt_df, "damaged history lines")
        return lines.filter(col("damaged").isNull()).drop("damaged", "file_path")

    return _empty_if_missing(spark, read, REPORT_SCHEMA)


def is_shared_history(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`append_reports` has written to this directory."""
    return any(
        re.fullmatch(f"{_APPEND_PREFIX}[0-9a-f]{{32}}", name)
        for name in Folder(spark, path).names()
    )


def _empty_if_missing(
    spark: SparkSession, read_fn: Callable[[], DataFrame], schema: str
) -> DataFrame:
    try:
        return read_fn()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_small_table(spark, [], schema)
