"""Explode counts into repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

ROWS_PER_BLOCK = 10_000


def repeat_rows(
    rows: DataFrame, num_copies: Column, name: str, spread_by: str
) -> DataFrame:
    """Repeat each row ``num_copies`` times, adding a zero-based copy index as column ``name``.

    One row may expand to a large share of the output. To avoid skew, each row is first split into blocks,
    which are repartitioned by ``spread_by`` and block offset before being exploded.
    """
    block_start = col("_block")
    block_starts = sequence(lit(0).cast("long"), num_copies - 1, lit(ROWS_PER_BLOCK))
    return (
        rows.filter(num_copies > 0)
        .withColumn("_block", explode(block_starts))
        .repartition(spread_by, "_block")
        .withColumn(
            name,
            explode(
                sequence(
                    block_start, least(block_start + ROWS_PER_BLOCK, num_copies) - 1
                )
            ),
        )
        .drop("_block")
    )
