"""Read and write the shop's CSV exports, as files with headers or as an archive table with one row per line.

An export folder has one of two layouts. With plain files, byte-order marks and all styles of line ending are
stripped on read. In a folder restored from an archive, each export is split into part files that repeat its first
line, line content is preserved exactly, and the ``_names`` table stores the original file names.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sha1,
    substring_index,
    url_decode,
    when,
)

from martforge.functions.csv_text import (
    parse_id,
    parse_price,
    parse_time,
    pushdown_barrier,
)
from martforge.operators.joins import lookup_join
from martforge.sources.files import Folder
from martforge.sources.findings import report_findings
from martforge.sources.line_files import LINES_PER_PART, write_parts
from martforge.sources.scratch import materialize, materialize_with_metrics
from martforge.sources.tables import EVENT_FIELDS

HEADER = ",".join(EVENT_FIELDS)
EXPORT_COLUMNS = ("file_name", *EVENT_FIELDS)
TEXT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_FIELDS)
# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
DIALECT = {"quote": '"', "escape": '"'}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"

_PARSERS = {"timestamp_ntz": parse_time, "bigint": parse_id, "double": parse_price}
_NAMES = "_names"
_NAMES_SCHEMA = "export string, file_name string, lost_first_line boolean"


class ParsedExports(NamedTuple):
    """Typed ``events`` from files with a valid header, and a ``files`` summary with one row per input file.

    The summary has ``file_path``, ``file_name``, ``has_header``, ``lines`` (the line count excluding the first line)
    and ``left_out`` (how many of those lines were dropped).
    """

    events: DataFrame
    files: DataFrame


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read any CSV with a header using Spark's permissive parsing.

    Without ``schema``, types are inferred, which requires an extra scan and lets one invalid value widen
    a column to string. With ``schema``, invalid values become null and a mismatched header fails the read.
    """
    reader = spark.read.options(
        header=True, enforceSchema=False, timestampNTZFormat=TIME_FORMAT, **DIALECT
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def parse_export_fields(line: Column) -> Column:
    """Parse a line into nine string fields, null where empty. ``misfit`` is non-null if the field count differs."""
    return from_csv(
        line,
        f"{TEXT_SCHEMA}, misfit string",
        {**DIALECT, "columnNameOfCorruptRecord": "misfit"},
    )


def cast_field(name: str, raw_value: Column) -> Column:
    """Cast a raw export field to its declared type, returning null for invalid values."""
    parser = _PARSERS.get(EVENT_FIELDS[name])
    return parser(raw_value) if parser else raw_value


def list_exports(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_path`` of every file under ``path`` without opening any of them."""
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select("_metadata.file_path")
    )


def read_exports(
    spark: SparkSession, path: str, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Read typed events from files with a valid header, and report the other files.

    Repeated headers and lines without exactly nine fields are dropped. Empty or unparseable fields
    become null. Only the requested ``columns`` are cast.
    """
    return parse_exports(spark, path, columns).events


def parse_exports(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = EXPORT_COLUMNS,
    only: Sequence[str] | None = None,
) -> ParsedExports:
    """Validate, count and parse the lines under ``path``, or in the files listed in ``only``, in a single scan.

    Spark's built-in header check would fail the whole read and sees only a file's first split. Instead, the parsed
    lines are materialized, and that table is used to identify each file's first line.
    """
    typed_cols = (
        cast_field(name, col("fields")[name]).alias(name)
        for name in columns
        if name != "file_name"
    )
    is_header = col("raw_line") == HEADER
    first_split_row_id = when(col("block_start") == 0, col("place"))
    lines = _read_lines(spark, path, only).select(
        "*", pushdown_barrier(parse_export_fields(col("raw_line")).alias("fields"))
    )
    lines = lines.select(
        "file_path",
        first_split_row_id.alias("place"),
        when(is_header, first_split_row_id).alias("header_place"),
        ((col("raw_line") != "") & ~is_header & col("fields.misfit").isNull()).alias(
            "is_event"
        ),
        *typed_cols,
    )
    lines = materialize(lines, "export-lines")

    has_header = coalesce(F.min("place") == F.min("header_place"), lit(False))
    data_line_count = count("*") - 1
    files = lines.groupBy("file_path").agg(
        has_header.alias("has_header"),
        data_line_count.alias("lines"),
        (data_line_count - when(has_header, count_if("is_event")).otherwise(0)).alias(
            "left_out"
        ),
    )
    files, metrics = materialize_with_metrics(
        _with_file_metadata(files, path),
        "exports",
        refused=count_if(~col("has_header")),
    )
    events = lines.filter("is_event")
    if metrics["refused"]:
        report_findings(
            files.filter(~col("has_header")).select("file_name", "lines"),
            "export with a wrong header",
        )
    if metrics["refused"] or "file_name" in columns:
        events = lookup_join(
            events, files.filter("has_header"), ["file_path"], weight="lines"
        )
    return ParsedExports(events.select(*columns), files)


def archive_exports(spark: SparkSession, path: str) -> DataFrame:
    """Return every line of the exports at ``path``, valid or not, as ``file_name``, ``line_no`` and ``raw_line``.

    Large files are read as multiple splits in parallel. Each task numbers its own lines, and the split offsets are
    computed from one summary row per split.
    """
    lines = materialize(_read_lines(spark, path), "placed-lines")
    split_keys = ["file_path", "block_start"]
    splits = _with_file_metadata(
        lines.groupBy(*split_keys).agg(
            count("*").alias("lines"), F.max("place").alias("last_place")
        ),
        path,
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy(*split_keys)
    )
    offsets = splits.withColumn("offset", cumulative_lines - col("last_place"))
    line_no = col("place") + col("offset")
    numbered = lookup_join(lines, offsets, split_keys, weight="lines").filter(
        (line_no > 1) | ~col("lost_first_line")
    )
    return numbered.select("file_name", line_no.alias("line_no"), "raw_line")


def restore_exports(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore an archive table of ``file_name``, ``line_no`` and ``raw_line`` to a new export folder.

    Large exports are split into part files, so no single task writes an entire one. Folders are named by a hash of
    the file name, so any name is safe. A missing first line is replaced by an empty one, which fails header validation.
    """
    part_lines = lines.withColumns(
        {"export": sha1("file_name"), "part": floor(col("line_no") / lines_per_part)}
    )
    headers = lines.filter(col("line_no") == 1).select("file_name", "raw_line")
    parts = (
        part_lines.select("export", "file_name", "part")
        .distinct()
        .join(headers, "file_name", "left")
    )
    parts = materialize(parts, "export-parts")
    with_headers = part_lines.filter(col("line_no") != 1).unionByName(
        parts.fillna(""), allowMissingColumns=True
    )
    write_parts(with_headers, folder, "export")
    name_lookup = parts.select(
        "export", "file_name", col("raw_line").isNull().alias("lost_first_line")
    )
    name_lookup.distinct().write.parquet(f"{folder}/{_NAMES}/all")


def _is_restored(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).holds(_NAMES)


def _read_lines(
    spark: SparkSession, path: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read each ``raw_line`` with its ``file_path``, split offset ``block_start`` and increasing row ID ``place``."""
    paths = (
        [path]
        if only is None
        else [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in only]
    )
    lines = spark.read.text(
        paths,
        lineSep="\n" if _is_restored(spark, path) else None,
        recursiveFileLookup=True,
    )
    return lines.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("raw_line"),
    )


def _with_file_metadata(files: DataFrame, path: str) -> DataFrame:
    """Add the export's ``file_name`` and ``lost_first_line`` flag for each ``file_path``."""
    spark = files.sparkSession
    if _is_restored(spark, path):
        export_hash = regexp_extract("file_path", r"/export=(\w+)/part=[^/]+/[^/]+$", 1)
        name_lookup = spark.read.schema(_NAMES_SCHEMA).parquet(f"{path}/{_NAMES}/all")
        return (
            files.withColumn("export", export_hash)
            .join(name_lookup, "export")
            .drop("export")
        )
    # The path is percent-encoded. Escape literal plus signs so they are not decoded as spaces.
    file_name = url_decode(
        replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    )
    return files.withColumns({"file_name": file_name, "lost_first_line": lit(False)})
