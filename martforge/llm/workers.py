"""Utilities for running NumPy and Arrow code on text in Python workers, in slices of bounded size."""

from __future__ import annotations

import hashlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from martforge.sources.files import Folder
from martforge.sources.scratch import application_folder

# Intermediate arrays are several times larger than the input text, so batches are processed in slices of this size.
SLICE_BYTES = 2 * 1024**2

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY_DIR = Path(__file__).resolve().parents[1]
_LIBRARY_ARCHIVE = "martforge-workers.zip"
_ship_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library so workers can import it without installing it, and limit the Arrow batch size.

    Each Arrow batch is buffered off-heap several times, so Spark's default size costs hundreds of megabytes per
    executor. The smaller size stays set because evaluation is lazy. An explicitly configured size is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(SLICE_BYTES))
    with _ship_lock:
        if _is_shipped(spark, _LIBRARY_ARCHIVE) or not _LIBRARY_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_LIBRARY_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_LIBRARY_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        spark.sparkContext.addPyFile(
            _stage_shared_file(spark, _LIBRARY_ARCHIVE, buffer.getvalue())
        )


def ship_file(spark: SparkSession, prefix: str, content: bytes) -> str:
    """Distribute ``content`` to all current and future executors, and return its name for ``SparkFiles.get``."""
    name = f"{prefix}-{hashlib.sha256(content).hexdigest()[:32]}"
    with _ship_lock:
        if not _is_shipped(spark, name):
            spark.sparkContext.addFile(_stage_shared_file(spark, name, content))
    return name


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF. It takes a slice of :func:`sanitize_text` output and returns one value per row."""
    prepare_workers(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (func(chunk) for texts in batches for chunk in iter_slices(texts))
        # Workers are reused, and the next task may need this memory for non-Arrow allocations.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    udf = arrow_udf(apply_to_slices, from_arrow_type(return_type)).asNondeterministic()
    return lambda text_col: udf(sanitize_text(text_col))


def sanitize_text(text_col: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text_col, lit("")))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split an array of strings or numeric lists into slices of at most ``SLICE_BYTES`` plus one value."""
    if pa.types.is_nested(values.type):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    _, starts, counts = np.unique(
        (np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True, return_counts=True
    )
    return (
        values.slice(start, count) for start, count in zip(starts, counts, strict=True)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _is_shipped(spark: SparkSession, name: str) -> bool:
    return any(path.endswith(f"/{name}") for path in spark.sparkContext.listFiles)


def _stage_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    folder = Folder(spark, application_folder(spark))
    folder.write_bytes(name, content)
    return folder.uri(name)
