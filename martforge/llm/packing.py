"""Pack documents into training sequences with little padding and no unnecessary splits.

Pieces of equal length are interchangeable, so the whole corpus reduces to one bin packing problem over a length
histogram with at most ``capacity`` entries. Spark computes the histogram, :mod:`martforge.llm.bin_plan` builds a
packing plan from it, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martforge.llm.bin_plan import BinPattern, plan_bins
from martforge.llm.frames import unwrap_rows, wrap_rows
from martforge.llm.tokens import Codec
from martforge.llm.workers import unflatten_bytes, lengths_to_offsets, make_text_udf
from martforge.sources.scratch import materialize
from martforge.sources.tables import create_small_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
PIECES_PER_BUCKET = 200_000
MIN_BUCKETS = 64

_PIECE_TYPE = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each bigint, first_offset bigint"


def tokenize_into_pieces(
    docs: DataFrame,
    codec: Codec,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Every piece after a document's first has exactly ``capacity`` tokens. Returns ``key``, the zero-based ``piece``
    index, ``start`` and ``length`` in tokens, and ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text yields one piece containing only ``end_id``. Every row is processed, including those with
    null or duplicate ids. Empty input gives empty output, and other columns are ignored.
    """
    split_udf = make_text_udf(
        docs.sparkSession,
        partial(_encode_and_split, codec, capacity, end_id),
        pa.list_(_PIECE_TYPE),
    )
    return docs.select(key, split_udf(text).alias("pieces")).select(
        key, inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    ``pieces`` must have ``key``, ``piece`` and a ``length`` from 1 to ``capacity``, and is eagerly materialized once.
    Pieces of equal length are ordered by a hash of their key, so the layout is independent of partitioning.
    Duplicate rows each get their own slot. Other columns pass through the shuffle unless an output column has the
    same name, so drop ``ids`` first if only the layout is needed.
    """
    rows = materialize(
        wrap_rows(pieces, length=col("length"), draw=xxhash64(key, "piece")), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(rows.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: each length adds at most a few patterns, so the table size is bounded by capacity alone.
    slots = broadcast(
        create_small_table(
            pieces.sparkSession,
            _iter_slots(plan_bins(length_counts, capacity)),
            _SLOT_SCHEMA,
        )
    )
    n_buckets = max(
        MIN_BUCKETS,
        math.ceil(max(length_counts.values(), default=0) / PIECES_PER_BUCKET),
    )
    rank = col("rank")
    slot_index = rank - col("first_rank")
    assigned = (
        _rank_within_length(rows, n_buckets)
        .join(slots, "length")
        .filter((slot_index >= 0) & (rank < col("end_rank")))
    )
    return unwrap_rows(
        assigned,
        sequence_id=col("first_sequence") + floor(slot_index / col("each")),
        offset=col("first_offset") + slot_index % col("each") * col("length"),
    )


def build_sequence_layout(
    docs: DataFrame, codec: Codec, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize and pack documents (``doc_id``, ``text``), replacing each piece's ids with an ``ids_crc32`` checksum."""
    pieces = tokenize_into_pieces(docs, codec, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated, unpadded ``ids`` and the ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _encode_and_split(
    codec: Codec, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    encoded = codec.encode(texts)
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    piece_index = np.arange(piece_offsets[-1]) - np.repeat(
        piece_offsets[:-1], piece_counts
    )
    end = (
        np.repeat(token_counts - (piece_counts - 1) * capacity, piece_counts)
        + piece_index * capacity
    )
    length = np.minimum(end, capacity)
    fields = [
        piece_index,
        end - length,
        length,
        unflatten_bytes(ids.view(np.uint8), ids.itemsize * lengths_to_offsets(length)),
    ]
    return pa.ListArray.from_arrays(
        piece_offsets,
        pa.StructArray.from_arrays(fields, _PIECE_TYPE.names).cast(_PIECE_TYPE),
    )


def _iter_slots(patterns: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per run in each pattern, mapping a rank range for that length to sequences and offsets."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for runs, n_bins in patterns:
        offset = 0
        for length, per_bin in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * n_bins, sequence_id, per_bin, offset
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        sequence_id += n_bins


def _rank_within_length(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Add a zero-based rank within each length. Ranking is bucketed because lengths may be heavily skewed."""
    rows = rows.withColumn("bucket", pmod("draw", lit(n_buckets)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    bucket_offsets = (
        rows.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", preceding_count.alias("before"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "bucket").orderBy("draw")) - 1
    )
    return rows.join(bucket_offsets, ["length", "bucket"]).withColumn(
        "rank", col("before") + rank_in_bucket
    )
