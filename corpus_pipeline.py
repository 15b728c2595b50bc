"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including any extra ones. Empty input produces empty output at every stage, and
texts are never truncated, regardless of length.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martforge.llm.credentials import redact_credentials
from martforge.llm.language import fit_language_model, filter_by_language_score
from martforge.llm.near_duplicates import drop_near_duplicates
from martforge.llm.packing import build_sequence_layout
from martforge.llm.quality import filter_by_quality
from martforge.llm.tables import read_documents
from martforge.llm.tokens import load_codec
from martforge.session import build_session
from martforge.sources.scratch import new_folder, scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the corpus and drop texts that are null, have no letters or match no known language.

    Documents with a null ``lang`` or id are scored like any other. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines per source and drop texts that are null, short, repetitive or lose too much content.

    Documents without a source are treated as a single source. Duplicate rows are all kept or all dropped.
    """
    return _recompute_n_chars(filter_by_quality(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping a single row for the document with the smallest id in each cluster.

    Documents with no words or no id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. Null texts and texts without credentials are unchanged."""
    return _recompute_n_chars(redact_credentials(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, one row per segment. A null or empty text yields one end-of-document token."""
    return build_sequence_layout(docs, load_codec(spark))


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir`` and return the output of the final stage.

    Each stage's output is written to ``<output_dir>/<stage>`` and read back. ``output_dir`` defaults to a new
    scratch directory. The final sequence layout references the texts in the ``secret_scan`` output.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("martforge-corpus"), args.input, args.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, since ``text`` may have changed."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
