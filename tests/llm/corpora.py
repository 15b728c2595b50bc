"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from martforge.sources.tables import create_small_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": ("ka", "ti", "mo", "ru", "ne", "shi", "yo", "wa"),
    "bb": ("sch", "ei", "ung", "ber", "ü", "ach", "ge", "pf"),
    "cc": ("при", "ов", "ст", "на", "ли", "же", "ко", "да"),
}
# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "count",
    "kept",
    "score",
    "ids",
    "host",
    "text_hash",
    "_salt",
    "length",
    "a.b",
    "x y",
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` random words, sometimes with stop words that other near-duplicates may share."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["the", "of", f"new{seed}"])
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], source: str | None = "site"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "aa", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_small_table(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value ``mine`` for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_table(df: DataFrame, data_dir, name: str) -> str:
    """Write ``df`` as a Parquet table in ``data_dir`` and return that directory."""
    df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def smallest_ids(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using naive label propagation."""
    labels = {node_id: node_id for node_id in ids}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
