"""Near-duplicate detection for embeddings using a forest of random-projection trees.

1. Cluster nearby vectors into balls to avoid enumerating the pairs within a cluster. Centres are replicated to every
   tree, so they are quantized to one byte per dimension; the radius includes the quantization error.
2. Partition the balls recursively in each tree, with overlapping splits. Spark builds the upper levels, fitting splits
   on a sample of each cell until a cell fits in one task; that task builds the subtree and compares within leaves.
3. Resolve tight balls and most pairs of them with the triangle inequality. Verify the rest in tiles of vectors.
4. Merge the edges into connected components, and derive each vector's edge count from the ball sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import FloatType

from martforge.llm.components import find_connected_components, find_spanning_edges
from martforge.llm.spill_trees import BallBuilder, SpillForest
from martforge.llm.tiles import compare_tiles, replicate_to_tiles
from martforge.llm.workers import unflatten_bytes, flatten_bytes, prepare_workers
from martforge.operators.joins import lookup_join, salted_join
from martforge.sources.scratch import materialize, materialize_with_metrics

# Sample sizes for splitting an oversized cell: approximate balls per cell, and minimum balls per split.
SAMPLED_PER_CELL = 8192
SAMPLED_PER_CUT = 128
BLOCK_VECTORS = 1024
TILE_VECTORS = 2048

_ORDER_BITS = 48
_MEMBER_SCHEMA_TEMPLATE = (
    "id bigint, family bigint, vector {}, ball bigint, radius double, centre binary"
)
_SPLIT_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "count": pa.int64(),
        "nodes": pa.list_(pa.int64()),
        "cuts": pa.list_(pa.float64()),
    }
)
_EDGE_COUNT_SCHEMA = pa.schema(
    {"id": pa.int64(), "links": pa.int64(), "a": pa.int64(), "b": pa.int64()}
)


def group_similar_vectors(
    vectors: DataFrame,
    forest: SpillForest = SpillForest(),
    key: str = "vec_id",
    vector_col: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return one row per integer id with ``n_links``, ``component_id`` (the minimum connected id) and ``kept``.

    Vectors are linked if their labels match and their double-precision cosine similarity is at least the forest's
    ``min_cosine``. There are no false positives; see :class:`SpillForest` for recall.

    A vector has no links if its label is null, or if it is null, empty or zero, or has a null or non-finite element.
    Vectors of different lengths are not compared. Rows are deduplicated by id, keeping the one with the smallest
    hash, and rows with a null id are dropped. Empty input gives empty output, and other columns are ignored.
    """
    prepare_workers(vectors.sparkSession)
    # Upcast float32 only inside the tasks, which halves the shuffle size.
    is_float32 = vectors.select(col(vector_col)[0]).schema[0].dataType == FloatType()
    typed_vector = col(vector_col).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    rows = vectors.select(col(key).cast("long"), typed_vector, label)
    rows = rows.toDF("id", "vector", "label").dropna(subset="id")
    members = materialize(_cluster_into_balls(rows, forest), "ball-members")
    balls = members.groupBy("family", "ball").agg(
        F.count("*").alias("size"),
        F.min("id").alias("least"),
        F.max("radius").alias("radius"),
        F.max("centre").alias("centre"),
    )
    balls = materialize(balls, "balls")
    ball_stats = balls.select(
        "ball", "size", "least", forest.is_tight(col("radius")).alias("is_tight")
    )
    candidate_pairs = materialize(_find_close_ball_pairs(balls, forest), "close-balls")
    verified = materialize(
        _verify(candidate_pairs.where(~col("is_certain")), ball_stats, members, forest),
        "verified",
    )

    certain_pairs = candidate_pairs.where("is_certain")
    neighbour_sizes = certain_pairs.select("a.ball", "b.size").union(
        certain_pairs.select("b.ball", "a.size")
    )
    neighbour_counts = neighbour_sizes.groupBy("ball").agg(
        F.sum("size").alias("reached")
    )
    components = find_connected_components(
        verified.select("a", "b")
        .dropna()
        .union(certain_pairs.select("a.least", "b.least"))
    )
    tight_balls = ball_stats.where("is_tight").join(neighbour_counts, "ball", "left")
    tight_balls = materialize(
        tight_balls.join(components.toDF("least", "of_ball"), "least", "left"),
        "tight-balls",
    )

    edge_count = sum(
        coalesce(term, lit(0)) for term in (col("size") - 1, "reached", "links")
    )
    component_id = coalesce("of_ball", "least", "of_vector", "id")
    return (
        rows.select("id")
        .distinct()
        .join(
            salted_join(
                members.select("id", "ball"), tight_balls, ["ball"], weight="size"
            ),
            "id",
            "left",
        )
        .join(components.toDF("id", "of_vector"), "id", "left")
        .join(verified.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .select(
            col("id").alias(key),
            edge_count.alias("n_links"),
            component_id.alias("component_id"),
        )
        .withColumn("kept", col(key) == col("component_id"))
    )


def _cluster_into_balls(rows: DataFrame, forest: SpillForest) -> DataFrame:
    """Sort valid vectors by sign bits so similar ones tend to be adjacent, then cluster them in a single pass."""
    row = struct("vector", "label")
    deduplicated = (
        rows.groupBy("id")
        .agg(min_by(row, xxhash64(row)).alias("row"))
        .select("id", "row.*")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_vectors = deduplicated.where(
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    valid_vectors = valid_vectors.select(
        "id", xxhash64("label", size("vector")).alias("family"), "vector"
    )
    prefix = F.slice("vector", 1, _ORDER_BITS)
    sign_bits = aggregate(
        prefix,
        lit(0).cast("long"),
        lambda bits, value: 2 * bits + (value > 0).cast("long"),
    )
    sorted_vectors = (
        valid_vectors.withColumn("signs", sign_bits)
        .orderBy("family", "signs", "id")
        .drop("signs")
    )
    return sorted_vectors.mapInArrow(
        partial(_build_balls, forest),
        _MEMBER_SCHEMA_TEMPLATE.format(dict(rows.dtypes)["vector"]),
    )


def _build_balls(
    forest: SpillForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    groups = (group for batch in batches for group in _iter_key_groups(batch, "family"))
    blocks = (
        group.slice(start, BLOCK_VECTORS)
        for group in groups
        for start in range(0, len(group), BLOCK_VECTORS)
    )
    for (_, dimensions), family_blocks in groupby(
        blocks, lambda block: (block["family"][0], len(block["vector"][0]))
    ):
        builder = BallBuilder(forest, dimensions)
        for block in family_blocks:
            ids = block["id"].to_numpy()
            unit_vectors = _normalize_vectors(block["vector"])
            ball_ids, centres = builder.add(ids, unit_vectors)
            quantized = _quantize_centres(centres)
            radii = 2 * np.arcsin(
                np.linalg.norm(unit_vectors - _dequantize_centres(quantized), axis=1)
                / 2
            )
            leader_centres = pc.if_else(ball_ids == ids, quantized, None)
            column_names = [*block.column_names, "ball", "radius", "centre"]
            yield pa.record_batch(
                [*block.columns, ball_ids, radii, leader_centres], column_names
            )


def _find_close_ball_pairs(balls: DataFrame, forest: SpillForest) -> DataFrame:
    """Return the distinct pairs of close balls that share a leaf in any tree, with the larger ball as ``a``."""
    max_family_size = (
        balls.groupBy("family").count().agg(F.max("count")).first()[0] or 0
    )
    tree_ids = sequence(lit(1), lit(forest.tree_count(max_family_size)))
    root_ids = transform(
        tree_ids, lambda tree_id: xxhash64(lit(forest.seed), "family", tree_id)
    )
    cells = balls.withColumn("cell", explode(root_ids))
    if max_family_size > forest.cell_size:
        cells = _split_cells(cells, forest)

    ball_type = "struct<size: bigint, ball: bigint, least: bigint>"
    pairs = cells.groupBy("family", "cell").applyInArrow(
        lambda cell: _compare_in_leaves(forest, cell),
        f"a {ball_type}, b {ball_type}, is_certain boolean",
    )
    return pairs.groupBy(greatest("a", "b").alias("a"), least("a", "b").alias("b")).agg(
        bool_or("is_certain").alias("is_certain")
    )


def _split_cells(cells: DataFrame, forest: SpillForest) -> DataFrame:
    """Split oversized cells, several tree levels per iteration, until every cell fits in one task."""
    columns = cells.columns
    cell = col("cell")
    count = col("count")
    finished_cells = []
    while True:
        oversized, metrics = materialize_with_metrics(
            cells.groupBy(cell).count().where(count > forest.cell_size), "cells"
        )
        if not metrics["rows"]:
            return reduce(DataFrame.unionByName, finished_cells, cells)
        is_sampled = pmod(xxhash64(cell, "ball"), count) < SAMPLED_PER_CELL
        sample = lookup_join(cells, oversized, ["cell"], weight="count").where(
            is_sampled
        )
        cuts = sample.groupBy("cell").applyInArrow(
            lambda rows: _fit_splits(forest, rows), from_arrow_schema(_SPLIT_SCHEMA)
        )
        cuts = materialize(cuts, "cuts").withColumn("is_dense", size("cuts") == 0)
        cells = lookup_join(
            cells,
            cuts.select(cell, count, "is_dense"),
            ["cell"],
            "left",
            weight="count",
        )
        finished_cells.append(cells.where(count.isNull()).select(columns))
        finished_cells.append(
            _split_into_block_pairs(cells.where("is_dense"), forest).select(columns)
        )
        cells = materialize(_route_balls(cells, cuts, columns, forest), "cells")


def _fit_splits(forest: SpillForest, sample: pa.Table) -> pa.Table:
    cell = sample["cell"][0].as_py()
    count = sample["count"][0].as_py()
    max_leaf_samples = max(
        min(SAMPLED_PER_CUT, len(sample) / 2),
        len(sample) * forest.cell_size / count / 2,
    )
    cuts: dict[int, float] = {}
    list(
        forest.descend(
            _dequantize_centres(sample["centre"]),
            sample["radius"].to_numpy(),
            cell,
            cuts,
            max_leaf_samples,
        )
    )
    return pa.table(
        [[cell], [count], [list(cuts)], [list(cuts.values())]], schema=_SPLIT_SCHEMA
    )


def _route_balls(
    cells: DataFrame, cuts: DataFrame, columns: list[str], forest: SpillForest
) -> DataFrame:
    """Route balls to child cells using the fitted splits. Each cell is salted, with its splits replicated per salt."""

    def route(balls: pa.Table, fitted_splits: pa.Table) -> pa.Table:
        (tree,), balls = fitted_splits.to_pylist(), balls.select(columns)
        if not len(balls):
            return balls
        thresholds = dict(zip(tree["nodes"], tree["cuts"], strict=True))
        leaves = dict(
            forest.descend(
                _dequantize_centres(balls["centre"]),
                balls["radius"].to_numpy(),
                tree["cell"],
                thresholds,
            )
        )
        child_ids = [
            np.random.default_rng([tree["cell"] % 2**64, node]).integers(2**63)
            for node in leaves
        ]
        child_ids = np.repeat(child_ids, [len(rows) for rows in leaves.values()])
        return balls.take(np.concatenate(list(leaves.values()))).set_column(
            columns.index("cell"), "cell", [child_ids]
        )

    num_salts = ceil(col("count") / forest.cell_size)
    salted_balls, replicated_splits = (
        df.where(~col("is_dense")).withColumn("part", salt).groupBy("cell", "part")
        for df, salt in (
            (cells, pmod(xxhash64("ball"), num_salts)),
            (cuts, explode(sequence(lit(0), num_salts - 1))),
        )
    )
    return salted_balls.cogroup(replicated_splits).applyInArrow(
        route, cells.select(columns).schema
    )


def _split_into_block_pairs(cells: DataFrame, forest: SpillForest) -> DataFrame:
    """Hash cells too dense to split into blocks, and create one cell per block pair so no ball pair is missed."""
    num_blocks = ceil(2 * col("count") / forest.cell_size)
    block = pmod(xxhash64("ball"), num_blocks)
    other_block = col("other")
    block_pairs = cells.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    ).where(block != other_block)
    return block_pairs.withColumn(
        "cell",
        xxhash64("cell", least(block, other_block), greatest(block, other_block)),
    )


def _compare_in_leaves(forest: SpillForest, cell: pa.Table) -> pa.Table:
    centres = _dequantize_centres(cell["centre"])
    radii = cell["radius"].to_numpy()
    leaves = forest.descend(
        centres, radii, cell["cell"][0].as_py(), {}, forest.leaf_size
    )
    pair_batches = [
        pairs
        for _, rows in leaves
        for pairs in forest.close_pairs(centres, radii, rows)
    ]
    left_indices, right_indices, is_certain = np.concatenate(pair_batches, axis=1)
    balls = cell.select(["size", "ball", "least"]).to_struct_array()
    return pa.table(
        {
            "a": balls.take(left_indices),
            "b": balls.take(right_indices),
            "is_certain": is_certain > 0,
        }
    )


def _verify(
    uncertain_pairs: DataFrame,
    balls: DataFrame,
    members: DataFrame,
    forest: SpillForest,
) -> DataFrame:
    """Compare each ``host`` ball's vectors with those of its smaller candidate balls, and its own if it is not tight.

    Each output row is either an edge count (``links``) for the vector ``id``, or an edge ``a``-``b``. In edges, a
    tight ball is represented by its minimum id, and any other vector by its own id.
    """
    self_pairs = balls.where(~col("is_tight")).select(col("ball").alias("host"), "ball")
    right_side = self_pairs.union(
        uncertain_pairs.select("a.ball", "b.ball")
    ).withColumn("is_left", lit(False))
    both_sides = right_side.union(
        right_side.select("host", "host", lit(True)).distinct()
    ).join(balls, "ball")
    vectors = lookup_join(members.select("id", "ball", "vector"), both_sides, ["ball"])
    node = when(col("is_tight"), col("least")).otherwise(col("id"))
    vectors = vectors.select(
        "host",
        "is_left",
        "id",
        "ball",
        "vector",
        node.alias("node"),
        lit(1).alias("weight"),
    )
    tiles = replicate_to_tiles(vectors, ["host"], TILE_VECTORS)
    return compare_tiles(
        tiles, ["host"], partial(_count_edges, forest), _EDGE_COUNT_SCHEMA
    )


def _count_edges(
    forest: SpillForest, left: pa.Table, right: pa.Table
) -> list[pa.ChunkedArray]:
    ids = left["id"].to_numpy(), right["id"].to_numpy()
    adjacency = (
        _normalize_vectors(left["vector"]) @ _normalize_vectors(right["vector"]).T
        >= forest.min_cosine
    ) & (ids[0][:, None] != ids[1])
    # The host ball's vectors also appear on the left, so count their edges only there.
    is_other_ball = pc.not_equal(right["ball"], right["host"]).to_numpy()
    degrees = np.concatenate(
        [adjacency.sum(axis=1), adjacency.sum(axis=0) * is_other_ball]
    )
    edge_counts = pa.table({"id": np.concatenate(ids), "links": degrees}).filter(
        degrees > 0
    )
    edges = pa.table(
        find_spanning_edges(adjacency, left["node"], right["node"]), names=["a", "b"]
    )
    return pa.concat_tables([edge_counts, edges], promote_options="default").columns


def _iter_key_groups(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    _, starts, counts = np.unique(batch[column], return_index=True, return_counts=True)
    return (
        batch.slice(start, count) for start, count in zip(starts, counts, strict=True)
    )


def _quantize_centres(centres: np.ndarray) -> pa.Array:
    """Quantize the direction of each centre to one int8 per dimension."""
    quantized = np.rint(
        np.iinfo(np.int8).max * centres / np.abs(centres).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return unflatten_bytes(
        quantized.ravel(), np.arange(len(quantized) + 1) * quantized.shape[1]
    ).cast(pa.binary())


def _dequantize_centres(quantized: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`_quantize_centres` into unit vectors."""
    data, _ = flatten_bytes(
        quantized.combine_chunks()
        if isinstance(quantized, pa.ChunkedArray)
        else quantized
    )
    centres = data.view(np.int8).reshape(len(quantized), -1).astype(np.float32)
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors, scaling by the maximum absolute value first to avoid overflow and underflow."""
    matrix = (
        pc.list_flatten(vectors)
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(np.float64, copy=False)
    )
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
