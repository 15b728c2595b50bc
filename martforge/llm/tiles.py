"""Pairwise comparison of rows within a group, partitioned into tiles that each fit in one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from martforge.llm.workers import prepare_workers
from martforge.operators.joins import lookup_join
from martforge.sources.scratch import materialize_with_metrics

# Minimum block size as a fraction of a full block. Smaller blocks increase row replication.
_MIN_BLOCK_FRACTION = 0.25


def replicate_to_tiles(
    df: DataFrame, group: Sequence[str], block_weight: int
) -> DataFrame:
    """Replicate each row to every ``tile`` of its group where it must be compared with the opposite side.

    ``df`` needs the columns ``id``, ``weight`` and ``is_left``. Each side of a group is hash-partitioned by id into
    blocks of about ``block_weight``, and a tile pairs one left block with one right block. Every left/right row pair
    in a group therefore occurs exactly once. Groups with an empty side are dropped. If there would be fewer full
    tiles than shuffle partitions, the block size is reduced to avoid concentrating the work in a few tiles.
    """
    is_left = col("is_left")
    left = col("left")
    right = col("right")
    weights = df.groupBy(*group).agg(
        F.sum(when(is_left, col("weight"))).alias("left"),
        F.sum(when(~is_left, col("weight"))).alias("right"),
    )
    weights, metrics = materialize_with_metrics(
        weights.dropna(), "sides", area=F.sum(left.cast("double") * right)
    )
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_size = min(
        block_weight,
        max(
            _MIN_BLOCK_FRACTION * block_weight,
            math.sqrt((metrics["area"] or 0) / num_tasks),
        ),
    )
    blocks = weights.withColumns(
        {
            "left_blocks": ceil(left / block_size),
            "right_blocks": ceil(right / block_size),
        }
    )

    block_id = pmod(
        xxhash64("id"), when(is_left, col("left_blocks")).otherwise(col("right_blocks"))
    )
    num_other_blocks = when(is_left, col("right_blocks")).otherwise(col("left_blocks"))
    other = col("other")
    tile = when(is_left, block_id * col("right_blocks") + other).otherwise(
        other * col("right_blocks") + block_id
    )
    return (
        lookup_join(df, blocks, group)
        .withColumn("other", explode(sequence(lit(0), num_other_blocks - 1)))
        .select(*df.columns, tile.alias("tile"))
    )


def compare_tiles(
    tiles: DataFrame,
    group: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], Sequence],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``compare`` to the left and right rows of each tile. It must return columns matching ``schema``."""
    prepare_workers(tiles.sparkSession)

    def compare_sides(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["is_left"])
        right = tile.filter(pc.invert(tile["is_left"]))
        # A side with only a few high-weight rows can have empty blocks.
        return (
            pa.table(list(compare(left, right)), schema=schema)
            if len(left) and len(right)
            else schema.empty_table()
        )

    return tiles.groupBy(*group, "tile").applyInArrow(
        compare_sides, from_arrow_schema(schema)
    )
