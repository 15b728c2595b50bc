"""Parse saved monitoring API responses: one JSON array of stages and one of jobs per application."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode_outer, when

from martforge.functions.json_text import json_integers, parse_object_array
from martforge.sources.findings import report_findings
from martforge.sources.scratch import materialize

# Fields parsed from the API responses; all others are ignored.
STAGE_JSON_FIELDS = (
    "stageId: bigint, attemptId: int, name: string, status: string, numCompleteTasks: bigint,"
    " shuffleReadBytes: bigint, shuffleWriteBytes: bigint"
)
JOB_JSON_FIELDS = (
    "jobId: bigint, name: string, status: string, stageIds: array<variant>"
)


def read_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<path>/app_id=<id>/stages.json`` and ``jobs.json`` as ``app_id``, ``stages_json`` and ``jobs_json``."""
    raw_df = spark.read.schema("value string, app_id string").text(path, wholetext=True)

    def get_listing_json(kind: str) -> Column:
        return F.max(
            when(col("_metadata.file_name") == f"{kind}.json", col("value"))
        ).alias(f"{kind}_json")

    return raw_df.groupBy("app_id").agg(
        get_listing_json("stages"), get_listing_json("jobs")
    )


def parse_stage_listing() -> Column:
    """Parse ``stages_json``, returning null unless it is a well-formed array of objects."""
    return parse_object_array(col("stages_json"), STAGE_JSON_FIELDS)


def parse_job_listing() -> Column:
    """Parse ``jobs_json``, returning null unless it is a well-formed array of objects."""
    return parse_object_array(col("jobs_json"), JOB_JSON_FIELDS)


def decode_stages(dumps: DataFrame) -> DataFrame:
    """Return one typed row per listed stage. Malformed listings are reported and skipped entirely."""
    stage = col("record")
    fields = [
        stage["stageId"].alias("stage_id"),
        stage["attemptId"].alias("attempt_no"),
        stage["name"].alias("stage_name"),
        stage["status"].alias("status"),
        stage["numCompleteTasks"].alias("num_complete_tasks"),
        stage["shuffleReadBytes"].alias("shuffle_read_bytes"),
        stage["shuffleWriteBytes"].alias("shuffle_write_bytes"),
    ]
    return _decode(dumps, parse_stage_listing(), fields, "stage")


def decode_jobs(dumps: DataFrame) -> DataFrame:
    """Return one typed row per listed job, preserving stage ID order. Malformed listings are reported."""
    job = col("record")
    fields = [
        job["jobId"].alias("job_id"),
        job["name"].alias("job_name"),
        job["status"].alias("status"),
        json_integers(job["stageIds"]).alias("stage_ids"),
    ]
    return _decode(dumps, parse_job_listing(), fields, "job")


def _decode(
    dumps: DataFrame, listing: Column, fields: list[Column], kind: str
) -> DataFrame:
    """Explode and materialize the listings so error reporting and the result share a single parsing pass."""
    records = (
        dumps.select("app_id", listing.alias("listing"))
        .withColumn("unreadable", col("listing").isNull())
        .select(
            "app_id",
            "unreadable",
            posexplode_outer("listing").alias("record_no", "record"),
        )
        .select("app_id", "unreadable", "record_no", *fields)
    )
    records = materialize(records, f"{kind}-records")
    report_findings(
        records.filter("unreadable").select("app_id"), f"unreadable {kind} listing"
    )
    return records.filter(col("record_no").isNotNull()).drop("unreadable")
