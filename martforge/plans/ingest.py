"""Ingest CSV exports as typed Parquet, and validate them before ingestion."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bit_and,
    bool_or,
    coalesce,
    count,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from martforge.functions.csv_text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_time,
    pushdown_barrier,
    split_fields,
)
from martforge.functions.units import coalesce_zero
from martforge.operators.joins import lookup_join
from martforge.operators.ordered import with_position
from martforge.operators.prepare import MART_INPUT_COLUMNS
from martforge.session import session_settings
from martforge.sources import csv_exports
from martforge.sources.csv_exports import HEADER, parse_export_fields, cast_field
from martforge.sources.findings import findings_beside, report_findings
from martforge.sources.scratch import materialize, scratch_scope
from martforge.sources.store import TableStore, publish
from martforge.sources.tables import EVENT_FIELDS, EVENT_SCHEMA

LANDED_FILE_BYTES = 16 * 1024**2
LANDED_SCHEMA = f"file_name string, {EVENT_SCHEMA}"
# Commit a large backlog in batches, so an interruption loses only the current batch.
FILES_PER_COMMIT = 20_000

_EXPORTS_PER_TASK = 64
# Ordered from narrowest to widest. Each numeric type covers the range of those before it.
_CANDIDATE_TYPES = ("int", "bigint", "decimal", "double", "timestamp", "string")


def land_exports(
    spark: SparkSession, path: str, output: str, file_bytes: int = LANDED_FILE_BYTES
) -> DataFrame:
    """Ingest new exports from ``path`` into the store at ``output`` and return all stored events.

    Incomplete events are included. The events and the list of ingested files are committed atomically,
    so reruns are idempotent, even after an interruption. Files are tracked by path and must not change
    after ingestion; files rejected for an invalid header are retried. ``file_bytes`` cannot limit the
    output file size for gzipped exports, because gzip is not splittable.
    """
    store = TableStore(spark, output)
    with scratch_scope(spark), findings_beside(output):
        landed_files = store.read("files", "file_path string")
        new_files = csv_exports.list_exports(spark, path).join(
            landed_files, "file_path", "left_anti"
        )
        new_files, position = with_position(new_files, ["file_path"]), F.col("position")
        for start in range(0, new_files.count(), FILES_PER_COMMIT):
            batch = new_files.filter(
                position.between(start + 1, start + FILES_PER_COMMIT)
            ).collect()
            with scratch_scope(spark):
                _land_files(store, path, [file.file_path for file in batch], file_bytes)
            store.commit()
    return store.read("events", LANDED_SCHEMA)


def _land_files(
    store: TableStore, path: str, file_paths: list[str], file_bytes: int
) -> None:
    # Each task reads at most file_bytes and writes one smaller file, which limits file size without a shuffle.
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(file_bytes),
        "spark.sql.files.openCostInBytes": str(file_bytes // _EXPORTS_PER_TASK),
    }
    with session_settings(store.spark, split_settings):
        events, files = csv_exports.parse_exports(store.spark, path, only=file_paths)
        store.append("events", events)
    store.append("files", files.filter("has_header").select("file_path"))
    dropped_counts = files.groupBy("file_name").agg(F.sum("left_out").alias("lines"))
    report_findings(dropped_counts.filter(F.col("lines") > 0), "lines left out")


def read_landed(spark: SparkSession, output: str) -> DataFrame:
    """Read all events that :func:`land_exports` has stored at ``output``."""
    return TableStore(spark, output).read("events")


def read_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read events using each export's header instead of a fixed schema, allowing any columns in any order.

    Each event column maps to the first field with that name, and is null if the field is missing, empty or invalid
    for its type. Extra fields, blank lines and repeated headers are ignored. Types are inferred per file from all
    rows: ``inferred_as_text`` lists the ID and price columns that are non-numeric in that file, which a job relying
    on schema inference would compare as strings.
    """
    lines = csv_exports.archive_exports(spark, path)
    line = F.col("raw_line")
    positions = transform(
        lit(list(EVENT_FIELDS)), lambda name: array_position(split_fields(line), name)
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", line.alias("header"), positions.alias("places")
    )
    rows = lookup_join(lines, headers, ["file_name"]).filter(
        (line != "") & (line != F.col("header"))
    )
    rows = rows.select(
        "file_name", "places", pushdown_barrier(split_fields(line).alias("fields"))
    )
    raw_fields = (
        nullif(get("fields", F.col("places")[index].cast("int") - 1), lit("")).alias(
            name
        )
        for index, name in enumerate(EVENT_FIELDS)
    )
    numeric_cols = [name for name in EVENT_FIELDS if name in MART_INPUT_COLUMNS]
    events = rows.select("file_name", pushdown_barrier(*raw_fields)).select(
        "file_name",
        *(cast_field(name, F.col(name)).alias(name) for name in EVENT_FIELDS),
        struct(
            *((~F.col(name).rlike(NUMBER_PATTERN)).alias(name) for name in numeric_cols)
        ).alias("is_text"),
    )
    events = materialize(events, "events-by-header")
    string_cols = array_compact(
        array(*(when(bool_or(f"is_text.{name}"), name) for name in numeric_cols))
    )
    inferred = events.groupBy("file_name").agg(string_cols.alias("inferred_as_text"))
    return lookup_join(events.drop("is_text"), inferred, ["file_name"])


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return archived lines after the header that fail validation, with the first failed check as ``reason``.

    The checks, in order: ``wrong_header`` (applies to the whole file), ``blank``, ``repeated_header``,
    ``field_count``, ``bad_value`` (an ID or the price cannot be parsed) and ``incomplete`` (one is empty or NaN).
    """
    line = F.col("raw_line")
    valid_headers = lines.filter((F.col("line_no") == 1) & (line == HEADER))
    valid_files = valid_headers.select("file_name", lit(True).alias("sound"))
    data_lines = lookup_join(
        lines.filter(F.col("line_no") > 1), valid_files, ["file_name"], "left"
    )
    parsed = data_lines.withColumn("fields", parse_export_fields(line))

    raw_fields = {name: F.col("fields")[name] for name in MART_INPUT_COLUMNS}
    has_bad_value = reduce(
        or_,
        (
            col.isNotNull() & cast_field(name, col).isNull()
            for name, col in raw_fields.items()
        ),
    )
    has_missing_value = reduce(or_, (col.isNull() for col in raw_fields.values())) | (
        raw_fields["price"] == "NaN"
    )
    reason = (
        when(F.col("sound").isNull(), "wrong_header")
        .when(line == "", "blank")
        .when(line == HEADER, "repeated_header")
        .when(F.col("fields.misfit").isNotNull(), "field_count")
        .when(has_bad_value, "bad_value")
        .when(has_missing_value, "incomplete")
    )
    validated = parsed.select(
        "file_name", "line_no", "raw_line", pushdown_barrier(reason.alias("reason"))
    )
    return validated.filter(F.col("reason").isNotNull())


def quarantine(lines: DataFrame, output: str) -> DataFrame:
    """Store the rejected lines at ``output``, report their counts per file and reason, and return them."""
    rejects = publish(find_rejected_lines(lines), output, "rejects")
    with findings_beside(output):
        report_findings(
            rejects.groupBy("file_name", "reason").agg(count("*").alias("lines")),
            "rejected lines",
        )
    return rejects


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each archived export.

    Line 1 is the header, and lines with a different field count are ignored. A single mismatched value widens a
    column, which reveals where schema inference would cause schema drift. Empty columns default to ``string``.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("raw_line")).alias("names")
    )
    columns = headers.select(
        "file_name",
        size("names").alias("width"),
        posexplode("names").alias("position", "column_name"),
    )
    # Pre-aggregate by field count, so the header join processes a few rows per file instead of every line.
    column_stats = (
        lines.filter(F.col("line_no") > 1)
        .select("file_name", split_fields(F.col("raw_line")).alias("fields"))
        .select("file_name", size("fields").alias("width"), "fields")
        .select(
            "file_name", "width", posexplode_outer("fields").alias("position", "value")
        )
        .filter(F.col("value") != "")
        .groupBy("file_name", "width", "position")
        .agg(
            count("*").alias("filled_values"),
            bit_and(_compatible_types_mask(F.col("value"))).alias("fitting"),
        )
    )
    narrowest_type = coalesce(
        *(
            when(F.col("fitting").bitwiseAND(_type_mask(name)) > 0, name)
            for name in _CANDIDATE_TYPES
        )
    )
    return columns.join(
        column_stats, ["file_name", "width", "position"], "left"
    ).select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        coalesce_zero("filled_values").alias("filled_values"),
        coalesce(narrowest_type, lit("string")).alias("inferred_type"),
    )


def _compatible_types_mask(value: Column) -> Column:
    """Return a bitmask of the types that can represent ``value``."""
    # Each failed cast incurs exception overhead, so cast integers once to the widest type and check ranges.
    integer = when(octet_length(value) < 10, 0).otherwise(
        value.try_cast("decimal(38, 0)")
    )
    integer_types = (
        when(
            integer.between(-(2**31), 2**31 - 1),
            _type_mask("int", "bigint", "decimal", "double", "string"),
        )
        .when(
            integer.between(-(2**63), 2**63 - 1),
            _type_mask("bigint", "decimal", "double", "string"),
        )
        .when(integer.isNotNull(), _type_mask("decimal", "double", "string"))
        .otherwise(_type_mask("double", "string"))
    )
    return (
        when(value.rlike(INTEGER_PATTERN), integer_types)
        .when(value.rlike(NUMBER_PATTERN), _type_mask("double", "string"))
        .when(parse_time(value).isNotNull(), _type_mask("timestamp", "string"))
        .otherwise(_type_mask("string"))
    )


def _type_mask(*types: str) -> int:
    return sum(1 << _CANDIDATE_TYPES.index(name) for name in types)
