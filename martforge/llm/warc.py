"""Write WARC archives, make them seekable, and read records by index.

An archive compressed as a single gzip stream is compact but not splittable, so one task must read it from the
start. :func:`normalize_archives` decompresses it once, writes each record as a separate gzip member and stores
the member offsets in a sidecar index, giving any task random access to any record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    unhex,
    when,
)

from martforge.llm.workers import SLICE_BYTES, prepare_workers
from martforge.operators.joins import lookup_join
from martforge.sources.files import Folder

MIN_REVISIT_BYTES = 1000
COMPRESSION_LEVEL = 1
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, target_uri string"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_BUFFER_BYTES = 1024**2
_RECORD_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    dest: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to single-stream gzip archives in a new folder.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes a response record, and the others become revisit records that
    refer to it and have no payload. Rows tied for the largest id and rows with a null id are responses. The id is
    stored in the ``Page-ID`` header.

    A missing URL becomes ``about:blank``, and spaces and control characters in a URL become ``%20``. Duplicate rows
    produce duplicate records, and empty input produces an empty archive. Other columns are ignored.
    """
    payload = coalesce("html", lit(""))
    df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals_df = (
        df.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    records_df = lookup_join(df, originals_df, ["content"], "left", weight="copies")
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": _BLANK_LINE.decode(),
    }
    records_df.select(_format_record(captured_at or datetime.now(UTC))).write.options(
        **options
    ).text(dest)


def normalize_archives(
    spark: SparkSession, source: str, dest: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite the ``.gz`` archives in ``source`` with one gzip member per record, and return their index.

    Each archive is streamed by one task, so neither archives nor records have to fit in memory. Records are preserved
    byte for byte, and multi-member archives are accepted. A truncated or malformed archive fails the job with an
    error naming the file. An archive with no records produces an empty archive. ``dest`` must be new or empty, and
    both folders must be on a file system that PyArrow supports. Files are published atomically under deterministic
    names, so task retries are safe.
    """
    folder = Folder(spark, dest)
    if folder.names():
        raise FileExistsError(f"{dest} is not empty")
    folder.create()
    prepare_workers(spark)
    archives = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.gz", recursiveFileLookup=True)
        .load(source)
    )
    rewritten = archives.select("path").mapInArrow(
        partial(_normalize_partition, folder.uri("."), level), "path string"
    )
    rewritten.write.format("noop").mode("append").save()
    return read_index(spark, dest)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of normalized archives as one row per record, with the full path in ``archive``."""
    index_df = spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return index_df.withColumn(
        "archive", concat(lit(f"{Folder(spark, folder).uri('.')}/"), "archive")
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records listed in ``index_df``. Filter the index first to read only the records you need.

    Returns the WARC ``headers`` keyed by lowercase name, the ``http_head`` if the record holds an HTTP message, and
    the raw ``payload``.
    """
    prepare_workers(index_df.sparkSession)
    schema = "headers map<string, string>, http_head binary, payload binary"
    return index_df.select("archive", "offset", "length").mapInArrow(
        _fetch_records, schema
    )


def _format_record(captured_at: datetime) -> Column:
    def format_header(name: str, value: Column | str) -> Column:
        return concat(lit(f"{name}: "), lit(value).cast("string"), lit("\r\n"))

    def build_record_id(id_col: str) -> Column:
        digest = md5(concat_ws(" ", id_col, F.hex("content")))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    is_revisit = col("page_id") < col("original")
    http_head = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        octet_length("payload"),
    )
    block = concat(http_head, when(is_revisit, "").otherwise(col("payload")))
    target_uri = regexp_replace(nullif(col("url"), lit("")), r"[\x00-\x20\x7F]", "%20")
    return concat_ws(
        "",
        lit("WARC/1.1\r\n"),
        format_header("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_header("WARC-Record-ID", build_record_id("page_id")),
        format_header(
            "WARC-Date", captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        format_header("WARC-Target-URI", coalesce(target_uri, lit("about:blank"))),
        format_header("WARC-Payload-Digest", concat(lit("sha1:"), sha1("payload"))),
        format_header("WARC-Profile", when(is_revisit, _REVISIT_PROFILE)),
        format_header("WARC-Refers-To", when(is_revisit, build_record_id("original"))),
        format_header("Page-ID", col("page_id")),
        format_header("Content-Type", "application/http; msgtype=response"),
        format_header("Content-Length", octet_length(block)),
        lit("\r\n"),
        block,
    )


def _normalize_partition(
    dest: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            try:
                _normalize_archive(path, dest, level)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(
                    f"{path} is not a sound WARC archive: {error}"
                ) from error
        yield batch


def _normalize_archive(source: str, dest: str, level: int) -> None:
    stem = posixpath.basename(source).partition(".")[0]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    file_system, path = _resolve_uri(source)
    # The archive is published before its sidecar, so an index never references a missing file.
    with (
        file_system.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
        _open_atomic_output(f"{dest}/{name}{INDEX_SUFFIX}") as sidecar,
        _open_atomic_output(f"{dest}/{name}") as archive,
    ):
        while head := _read_head(stream):
            offset, headers = archive.tell(), _parse_head(head)
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            archive.write(compressor.compress(head))
            for chunk in _read_block(stream, headers):
                archive.write(compressor.compress(chunk))
            archive.write(compressor.compress(_BLANK_LINE) + compressor.flush())
            entry = {
                "archive": name,
                "offset": offset,
                "length": archive.tell() - offset,
                "record_type": headers.get("warc-type"),
                "record_id": headers.get("warc-record-id"),
                "target_uri": headers.get("warc-target-uri"),
            }
            sidecar.write(f"{json.dumps(entry)}\n".encode())


def _read_head(stream: BinaryIO) -> bytes:
    """Read the next record's version line, header fields and blank line. Returns empty bytes at EOF."""
    while (line := stream.readline(_BUFFER_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    lines = [line]
    while line.rstrip(b"\r\n"):
        if not (line := stream.readline()):
            raise EOFError("it ends inside a record's header")
        lines.append(line)
    return b"".join(lines)


def _parse_head(head: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def _read_block(stream: BinaryIO, headers: dict[str, str]) -> Iterator[bytes]:
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    remaining = int(headers["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, _BUFFER_BYTES))):
            raise EOFError("it ends inside a record's block")
        remaining -= len(chunk)
        yield chunk


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for uri, members in groupby(entries, itemgetter("archive")):
        file_system, path = _resolve_uri(uri)
        with file_system.open_input_file(path) as archive:
            for member in members:
                record = zlib.decompress(
                    archive.read_at(member["length"], member["offset"]), _GZIP_WBITS
                )
                records.append(_split_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _split_record(record: bytes) -> dict:
    head, block = _split_at_blank_line(record.removesuffix(_BLANK_LINE))
    headers = _parse_head(head)
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, payload = _split_at_blank_line(block) if is_http else (None, block)
    return {"headers": headers, "http_head": http_head, "payload": payload}


def _split_at_blank_line(message: bytes) -> tuple[bytes, bytes]:
    separator = re.search(rb"\n\r?\n", message)
    body_start = separator.end() if separator else len(message)
    return message[:body_start], message[body_start:]


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and rename it to ``uri`` on success."""
    file_system, path = _resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))
