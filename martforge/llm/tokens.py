"""Byte-level BPE encoding and decoding of a corpus, using a precomputed lexicon of frequent words.

Spark counts words across the corpus. The most frequent are encoded once and compiled, with their token ids,
into a transducer that every worker memory-maps. Other words are encoded on the fly, so the lexicon
affects performance but never the output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from martforge.llm.byte_bpe import TOKEN_IDS_TYPE, ByteBpe
from martforge.llm.frames import unwrap_rows, wrap_rows
from martforge.llm.transducer import Transducer, compile_transducer
from martforge.llm.workers import (
    prepare_workers,
    ship_file,
    iter_slices,
    make_text_udf,
    sanitize_text,
)
from martforge.sources.scratch import materialize, scratch_scope

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_BYTES = 32

_SLICES_PER_AGGREGATION = 8
_ROUND_TRIP_TYPE = pa.struct({"ids": TOKEN_IDS_TYPE, "decoded": pa.string()})


@dataclass(frozen=True)
class Codec:
    """A BPE codec that references its vocabulary and optional lexicon by their ``SparkFiles`` names."""

    vocabulary: str
    lexicon: str | None = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a slice of texts to token ids. Each distinct word in the slice is looked up or merged once."""
        words, word_offsets = _load_vocabulary(self.vocabulary).split(texts)
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode a batch of token id lists to texts."""
        chunks = [
            _load_vocabulary(self.vocabulary).decode(chunk)
            for chunk in iter_slices(ids)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode a slice of texts, returning structs of token ids and decoded text."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], fields=list(_ROUND_TRIP_TYPE)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        bpe = _load_vocabulary(self.vocabulary)
        if self.lexicon is None:
            return bpe.merge(words)
        lexicon_ids = _load_lexicon(self.lexicon).look_up(words)
        miss_indices = pc.indices_nonzero(lexicon_ids.is_null()).to_numpy()
        order = np.arange(len(words))
        order[miss_indices] = len(words) + np.arange(len(miss_indices))
        return pa.concat_arrays(
            [lexicon_ids, bpe.merge(words.take(miss_indices))]
        ).take(order)


def load_codec(spark: SparkSession, path: str | None = None) -> Codec:
    """Send a local ``tokenizers`` file to the executors; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_bytes()
    prepare_workers(spark)
    codec = Codec(ship_file(spark, "vocabulary", tokenizer_json))
    _load_vocabulary(codec.vocabulary)
    return codec


def count_words(docs_df: DataFrame, codec: Codec, text_col: str = "text") -> DataFrame:
    """Return the exact ``count`` of each ``word`` in the corpus that is short enough for a lexicon."""
    count_partition = partial(_count_words, codec)
    partial_counts = docs_df.select(sanitize_text(text_col)).mapInArrow(
        count_partition, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def with_lexicon(
    codec: Codec,
    docs_df: DataFrame,
    max_words: int = MAX_LEXICON_WORDS,
    text_col: str = "text",
) -> Codec:
    """Return a copy of the codec with a lexicon of up to ``max_words`` of the most frequent repeated words.

    Words tied at the cutoff are all excluded. The cutoff is computed from a histogram of word frequencies, which
    has fewer than sqrt(2 * N) rows for a corpus of N words.
    """
    spark = docs_df.sparkSession
    with scratch_scope(spark):
        counts = materialize(
            count_words(docs_df, codec, text_col).filter(col("count") > 1),
            "word-counts",
        )
        histogram = sorted(
            counts.groupBy(col("count").alias("level")).count().collect(), reverse=True
        )
        cutoff_index = np.searchsorted(
            np.cumsum([num_words for _, num_words in histogram]),
            max_words,
            side="right",
        )
        cutoff_count = (
            histogram[cutoff_index][0] if cutoff_index < len(histogram) else 0
        )
        words = (
            counts.filter(col("count") > cutoff_count)
            .toArrow()["word"]
            .combine_chunks()
        )
    ids = _load_vocabulary(codec.vocabulary).merge(words)
    lexicon = compile_transducer(
        dict(zip(words.to_pylist(), ids.to_pylist(), strict=True))
    )
    return replace(codec, lexicon=ship_file(spark, "lexicon", lexicon))


def encode_texts(docs_df: DataFrame, codec: Codec, text_col: str = "text") -> DataFrame:
    """Add the token ``ids`` of each full text, matching the ``tokenizers`` library with no special tokens added.

    A special token that appears literally in a text gets its id. Null or empty text yields an empty list. Rows are
    encoded independently, so duplicates are preserved and empty input gives empty output. Other columns pass
    through, but an existing ``ids`` column is replaced.
    """
    encode_udf = make_text_udf(docs_df.sparkSession, codec.encode, TOKEN_IDS_TYPE)
    return unwrap_rows(wrap_rows(docs_df, ids=encode_udf(text_col)), ids=col("ids"))


def decode_ids(df: DataFrame, codec: Codec, ids_col: Column | str = "ids") -> DataFrame:
    """Decode ``ids_col`` into a ``decoded`` column, replacing any existing column of that name.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_udf = arrow_udf(codec.decode, "string").asNondeterministic()
    return unwrap_rows(
        wrap_rows(df, decoded=decode_udf(ids_col)), decoded=col("decoded")
    )


def encode_and_decode(
    docs_df: DataFrame, codec: Codec, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids`, using one Python worker per task instead of two."""
    udf = make_text_udf(docs_df.sparkSession, codec.round_trip, _ROUND_TRIP_TYPE)
    return unwrap_rows(
        wrap_rows(docs_df, both=udf(text_col)),
        ids=col("both.ids"),
        decoded=col("both.decoded"),
    )


def _count_words(
    codec: Codec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bpe = _load_vocabulary(codec.vocabulary)
    slice_counts = (
        pc.value_counts(bpe.split(chunk)[0])
        for batch in batches
        for chunk in iter_slices(batch[0])
    )
    for count_arrays in batched(slice_counts, _SLICES_PER_AGGREGATION):
        counts = pa.Table.from_struct_array(pa.chunked_array(count_arrays))
        counts = counts.filter(
            pc.less_equal(pc.binary_length(counts["values"]), MAX_LEXICON_WORD_BYTES)
        )
        counts = counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        yield from pa.table(
            {"word": counts["values"].cast(pa.binary()), "count": counts["counts_sum"]}
        ).to_batches()


@cache
def _load_vocabulary(name: str) -> ByteBpe:
    return ByteBpe(Path(SparkFiles.get(name)).read_bytes())


@cache
def _load_lexicon(name: str) -> Transducer:
    return Transducer(SparkFiles.get(name))
