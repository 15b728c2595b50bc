"""Connected components over duplicate pairs.

Duplicates form dense clusters, so each task first reduces its edges to one star graph per cluster. Iterations
then alternate pointer jumping with that local union-find. This is the star algorithm of Kiveris et al. (2014),
applied per partition instead of per neighbourhood. No task holds much more than ``LINKS_PER_TASK`` edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, spark_partition_id

from martforge.llm.workers import prepare_workers
from martforge.operators.joins import salted_join
from martforge.sources.scratch import IterationCheckpointer

LINKS_PER_TASK = 500_000

_STAR_EDGE_SCHEMA = "node bigint, component bigint, at_home boolean, moved boolean"


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the edges ``a``-``b`` to ``component``, the minimum id connected to it."""
    prepare_workers(links.sparkSession)
    checkpointer = IterationCheckpointer(links.sparkSession, "duplicate-groups")

    def checkpoint(star_edges: DataFrame) -> tuple[DataFrame, dict]:
        spans_partitions = F.min("task") < F.max("task")
        return checkpointer.save(
            star_edges.withColumn("task", spark_partition_id()),
            moved=bool_or("moved"),
            spread=spans_partitions,
        )

    initial_edges = links.select(
        col("a").cast("long"), col("b").cast("long"), lit(True)
    )
    star_edges, metrics = checkpoint(
        initial_edges.mapInArrow(_union_find_per_batch, _STAR_EDGE_SCHEMA)
    )
    while metrics["moved"]:
        # ``at_home`` marks the one partition a node's edges were shuffled to, so it has at most one parent here.
        parents = star_edges.filter("at_home").select(
            col("node").alias("component"), col("component").alias("parent")
        )
        compressed_edges = salted_join(
            star_edges, parents, ["component"], "left", most_rows=metrics["rows"]
        ).select(
            "node",
            coalesce("parent", "component"),
            col("parent").isNotNull() | ~col("at_home"),
        )
        num_partitions = math.ceil(metrics["rows"] / LINKS_PER_TASK)
        star_edges, metrics = checkpoint(
            compressed_edges.repartition(num_partitions, "node").mapInArrow(
                _union_find, _STAR_EDGE_SCHEMA
            )
        )
        if not metrics["spread"]:
            break
    return star_edges.select("node", "component")


def find_spanning_edges(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an adjacency matrix between two id arrays to at most one edge per id, preserving connectivity."""
    ids, node_indices = np.unique(
        np.concatenate([left_ids, right_ids]), return_inverse=True
    )
    row_nodes, column_nodes = np.split(node_indices, [len(left_ids)])
    roots = np.arange(len(ids))
    while (
        adjacency := adjacency & (roots[row_nodes, None] != roots[column_nodes])
    ).any():
        # Taking one edge per row and per column at least halves the number of components left to merge.
        i = np.flatnonzero(adjacency.any(axis=1))
        j = np.flatnonzero(adjacency.any(axis=0))
        a = np.concatenate([row_nodes[i], row_nodes[adjacency.argmax(axis=0)[j]]])
        b = np.concatenate([column_nodes[adjacency.argmax(axis=1)[i]], column_nodes[j]])
        roots = find_min_reachable_nodes(len(ids), roots[a], roots[b])[roots]
    has_parent = roots != np.arange(len(ids))
    return ids[has_parent], ids[roots[has_parent]]


def find_min_reachable_nodes(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum node reachable over the edges ``a``-``b`` for each node from 0 to ``count - 1``."""
    roots = np.arange(count)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        a, b = roots[a], roots[b]
    return roots


def _union_find_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _union_find([batch])


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        a, b, moved = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
        roots = ids[find_min_reachable_nodes(len(ids), *endpoints.reshape(2, -1))]
        star_edges = {
            "node": ids,
            "component": roots,
            "at_home": np.isin(ids, a),
            "moved": np.full(len(ids), moved.any()),
        }
        yield pa.record_batch(star_edges).filter(roots != ids)
