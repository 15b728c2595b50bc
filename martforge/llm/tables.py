"""Readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.sources.files import Folder
from martforge.sources.tables import table_path

_MIN_SPLIT_BYTES = 4 * 1024**2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it is too small for one input split per core."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, data_dir).size("documents.parquet") < num_cores * _MIN_SPLIT_BYTES
    )
    return docs_df.repartition(num_cores) if is_small else docs_df
