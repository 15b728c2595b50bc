"""Language identification with a recurrent network that classifies every byte of a text.

The network is trained on a bounded sample of labelled excerpts and serialized with the tasks. Texts of any
length are split into windows, with context on both sides, and classified in batches. A document's
probabilities are mean-pooled over all of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    substring,
    when,
    xxhash64,
)

from martforge.llm import gru
from martforge.llm.frames import unwrap_rows, wrap_rows
from martforge.llm.workers import (
    flatten_bytes,
    lengths_to_offsets,
    make_text_udf,
    sanitize_text,
)

UNDETERMINED = "und"
MIN_SCORE = 0.4
WINDOW_BYTES = 256
CONTEXT_BYTES = 16

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BATCH_SIZE = 512
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_excerpts`` and ``excerpt_chars`` cap the sample regardless of corpus size."""

    max_excerpts: int = 8000
    excerpt_chars: int = 400
    units: int = 16
    steps: int = 100
    steps_per_language: int = 25
    batch_sequences: int = 64
    sequence_bytes: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each of its labels."""

    languages: tuple[str, ...]
    network: gru.Network

    def pool(self, texts: pa.Array) -> pa.Array:
        """Return the mean probability of each language over the bytes of each text."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, probabilities, is_text in self._label_windows(texts):
            np.add.at(
                sums, text_indices, (probabilities * is_text[:, None]).sum(axis=0).T
            )
        means = sums / np.maximum(sums.sum(axis=1, keepdims=True), 0.5)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(self.languages), means.ravel()
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Segment each text into single-language spans, using the prediction for each character's first byte."""
        data, offsets = flatten_bytes(texts)
        label_batches = [
            probabilities.argmax(axis=1).T[is_text.T]
            for _, probabilities, is_text in self._label_windows(texts)
        ]
        byte_labels = np.concatenate([np.empty(0, int), *label_batches])
        text_spans = []
        for start, end in pairwise(offsets):
            char_labels = byte_labels[start:end][data[start:end] >> 6 != 2]
            boundaries = np.flatnonzero(
                np.diff(char_labels, prepend=-1, append=-1)
            ).tolist()
            text_spans.append(
                [
                    (span_start, span_end, self.languages[char_labels[span_start]])
                    for span_start, span_end in pairwise(boundaries)
                ]
            )
        return pa.array(text_spans, _SPANS_TYPE)

    def _label_windows(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, probabilities and non-padding mask for each batch of windows."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[text_indices]
            + (
                np.arange(len(text_indices))
                - lengths_to_offsets(window_counts)[text_indices]
            )
            * WINDOW_BYTES
        )
        window_slice = slice(CONTEXT_BYTES, CONTEXT_BYTES + WINDOW_BYTES)
        for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            positions = (
                starts[batch]
                + np.arange(-CONTEXT_BYTES, WINDOW_BYTES + CONTEXT_BYTES)[:, None]
            )
            is_text = (positions >= offsets[text_indices[batch]]) & (
                positions < offsets[text_indices[batch] + 1]
            )
            sequences = np.where(is_text, data.take(positions, mode="clip"), gru.PAD)
            yield text_indices[batch], gru.predict_label_probabilities(
                self.network, sequences, CONTEXT_BYTES
            ), is_text[window_slice]


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model to predict ``lang_col`` from ``text_col`` alone.

    Rows with no language or no letters are ignored, and duplicate texts count once. Each language gets an equal
    share of the sample, selected by text hash, so the model is independent of row order and partitioning.
    If there are no valid rows, the model's only language is ``UNDETERMINED``.
    """
    labelled_docs = docs.select(
        sanitize_text(text_col).alias("text"),
        col(lang_col).cast("string").alias("lang"),
    )
    excerpts = _sample_excerpts(labelled_docs, config)
    languages = tuple(sorted({language for language, _ in excerpts})) or (UNDETERMINED,)
    rng = np.random.default_rng(config.seed)
    network = gru.Network.untrained(len(languages), config.units, rng)
    if len(languages) > 1:
        gru.train(
            network,
            list(_iter_training_batches(excerpts, languages, config, rng)),
            config.learning_rate,
        )
    return LanguageModel(languages, network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add document-level ``lang_probabilities``, the most probable language ``lang_pred``, and its ``score``.

    Ties go to the language that sorts first. Text that is null, empty or has no letters is ``UNDETERMINED``, with
    score 0 and null probabilities. Rows are scored independently without a shuffle, so duplicates are preserved and
    empty input gives empty output. Other columns pass through unless overwritten by a result column.
    """
    pooled = col("pooled")
    languages = lit(list(model.languages))
    top_language = get(
        languages, array_position(pooled, array_max(pooled)).cast("int") - 1
    )
    return unwrap_rows(
        _with_pooled_predictions(docs, model, text_col),
        lang_pred=coalesce(top_language, lit(UNDETERMINED)),
        score=when(top_language != UNDETERMINED, array_max(pooled)).otherwise(0.0),
        lang_probabilities=map_from_arrays(languages, pooled),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose top language probability is at least ``min_score``, unchanged.

    Texts with no letters are dropped. A model with fewer than two languages cannot discriminate and keeps the rest.
    """
    return unwrap_rows(
        _with_pooled_predictions(docs, model, text_col).filter(
            array_max("pooled") >= min_score
        )
    )


def detect_language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_spans``, an array of (``start``, ``end``, ``lang``) spans covering the text's code points, if any."""
    spans_udf = make_text_udf(docs.sparkSession, model.spans, _SPANS_TYPE)
    return unwrap_rows(
        wrap_rows(docs, spans=spans_udf(text_col)), lang_spans=col("spans")
    )


def _with_pooled_predictions(
    docs: DataFrame, model: LanguageModel, text_col: str
) -> DataFrame:
    pool_udf = make_text_udf(docs.sparkSession, model.pool, pa.list_(pa.float64()))
    rows = wrap_rows(
        docs, pooled=pool_udf(text_col), has_letter=col(text_col).rlike(_LETTER_PATTERN)
    )
    return rows.withColumn("pooled", when(col("has_letter"), col("pooled")))


def _sample_excerpts(
    labelled_docs: DataFrame, config: TrainingConfig
) -> list[tuple[str, str]]:
    """Sample excerpts stratified by language, taking one from the text with the lowest hash in each hash bucket."""
    labelled_docs = labelled_docs.filter(col("lang").isNotNull())
    num_languages = labelled_docs.select("lang").distinct().count()
    if num_languages > config.max_excerpts:
        raise ValueError(
            f"{num_languages} languages cannot be learned from {config.max_excerpts} excerpts"
        )
    buckets_per_language = config.max_excerpts // max(1, num_languages)

    text_hash = xxhash64("text")
    start = (
        pmod(
            xxhash64(text_hash),
            greatest(length("text") - config.excerpt_chars, lit(0)) + 1,
        )
        + 1
    )
    candidates = labelled_docs.filter(col("text").rlike(_LETTER_PATTERN)).select(
        "lang",
        text_hash.alias("draw"),
        pmod(text_hash, lit(buckets_per_language)).alias("slot"),
        substring("text", start.cast("int"), config.excerpt_chars).alias("excerpt"),
    )
    sample = candidates.groupBy("lang", "slot").agg(min_by("excerpt", "draw"))
    return sorted((language, excerpt) for language, _, excerpt in sample.collect())


def _iter_training_batches(
    excerpts: list[tuple[str, str]],
    languages: tuple[str, ...],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sequences from the sorted excerpts. A quarter switch language to mimic mixed-language text."""
    data, offsets = flatten_bytes(
        pc.ascii_lower(pa.array([excerpt for _, excerpt in excerpts]))
    )
    language_offsets = offsets[
        np.searchsorted([language for language, _ in excerpts], languages, side="right")
    ]
    language_offsets = np.concatenate([[0], language_offsets])
    time_steps = np.arange(config.sequence_bytes)[:, None]

    def sample_sequences() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=config.batch_sequences)
        starts = rng.integers(language_offsets[labels], language_offsets[labels + 1])
        ends = offsets[np.searchsorted(offsets, starts, side="right")]
        return (
            np.where(
                starts + time_steps < ends,
                data.take(starts + time_steps, mode="clip"),
                gru.PAD,
            ),
            labels,
        )

    for _ in range(config.steps + config.steps_per_language * len(languages)):
        is_before_switch = time_steps < rng.integers(
            1, 4 * config.sequence_bytes, size=config.batch_sequences
        )
        yield tuple(
            np.where(is_before_switch, first, second)
            for first, second in zip(
                sample_sequences(), sample_sequences(), strict=True
            )
        )
