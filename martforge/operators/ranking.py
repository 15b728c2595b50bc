"""Ranking by a count within groups. Ties share a rank and leave gaps: 1, 2, 2, 4."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank

from martforge.operators.joins import salted_join

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_ranked(
    df: DataFrame, group_cols: Sequence[str], count_col: str, max_rank: int
) -> DataFrame:
    """Return the rows ranked up to ``max_rank`` in each group by descending count, including ties.

    Spark's window group limit optimization filters each task's rows before the shuffle, so only the top rows
    of a large group are shuffled. It does not apply to very high limits, which fall back to :func:`rank_all`.
    """
    if max_rank > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = rank_all(df, group_cols, count_col)
    else:
        ranked = df.withColumn(
            "rank",
            rank().over(Window.partitionBy(*group_cols).orderBy(desc(count_col))),
        )
    return ranked.filter(col("rank") <= max_rank)


def rank_all(df: DataFrame, group_cols: Sequence[str], count_col: str) -> DataFrame:
    """Add ``rank`` to every row without sorting an entire group in one task. Group keys must not be null.

    Rank depends only on the count, so the distinct counts are ranked and joined back. Counts that sum
    to n have fewer than sqrt(2n) distinct positive values, regardless of the number of rows.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(count_col))
    ranked_counts = (
        df.groupBy(*group_cols, count_col)
        .agg(count("*").alias("_ties"))
        .withColumn(
            "rank", (F.sum("_ties").over(rank_window) - col("_ties") + 1).cast("int")
        )
    )
    return salted_join(
        df, ranked_counts, [*group_cols, count_col], weight="_ties"
    ).drop("_ties")
