"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# User event fields, in the column order of the shop's CSV exports.
EVENT_FIELDS = {
    "event_time": "timestamp_ntz",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}
EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_FIELDS.items()
)

API_METRICS_TYPE = (
    "struct<jobs_count: bigint, stages_count: bigint, stages_completed: bigint,"
    " shuffle_read_mb: double, shuffle_write_mb: double>"
)

SCHEMAS = {
    "shop_events": f"{EVENT_SCHEMA}, load_date date",
    "event_csv_lines": "file_name string, line_no bigint, raw_line string",
    "mart_runs": (
        "run_id string, app_id string, started_at timestamp_ntz, nodes int, optimized boolean,"
        " multiply int, memory_used_mb double"
    ),
    "step_spans": "run_id string, seq bigint, step string, start_ms bigint, end_ms bigint",
    "stage_records": (
        "app_id string, stage_id bigint, attempt_no int, stage_name string, status string,"
        " num_complete_tasks bigint, input_bytes bigint, shuffle_read_bytes bigint,"
        " shuffle_write_bytes bigint, submitted_ms bigint"
    ),
    "job_records": "app_id string, job_id bigint, job_name string, status string, stage_ids array<bigint>",
    "event_logs": "log_id bigint, line_no bigint, raw_line string",
    "monitor_dumps": "app_id string, stages_json string, jobs_json string",
    "report_files": "file_path string, file_text string",
    "run_history": (
        "run_id string, experiment string, execution_time_sec double, memory_used_mb double,"
        f" spark_api_metrics {API_METRICS_TYPE}, stages_timing map<string, double>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table, repartitioning if it has too few partitions for the available cores.

    Text compresses well, so a few input splits can hold a lot of data. Large tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
