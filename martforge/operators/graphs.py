"""Iterative graph algorithms on edge tables.

Each runs to convergence rather than for a fixed number of iterations, and checkpoints its state to the
shared scratch directory. Adjacency lists are never collected, so high-degree nodes are safe.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from martforge.operators.joins import may_be_hot, salted_join
from martforge.sources.scratch import IterationCheckpointer, materialize_with_metrics

DAMPING = 0.85
RANK_TOLERANCE = 0.001

# Iterations between checkpoints run as a single query that shuffles the edges only once.
_RANK_ITERATIONS_PER_CHECKPOINT = 6
_PRUNE_ITERATIONS_PER_CHECKPOINT = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges ``a``-``b``, labeling each by its smallest node.

    Returns ``node`` and ``component`` for every node except the smallest in each component.
    Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): the edge count never grows, and a path graph converges in O(log n) iterations.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "components")
    links = edges.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    links, metrics = checkpointer.save(
        links.filter(col("high") > col("low")).distinct(), moved=F.count("*")
    )
    while metrics["moved"]:
        num_edges = metrics["rows"]
        links, metrics = checkpointer.save(
            _small_star(_large_star(links, num_edges), num_edges),
            moved=count_if("moved"),
        )
    return links.select(col("high").alias("node"), col("low").alias("component"))


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbor, if it has one."""
    min_neighbors = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return salted_join(
        edges, min_neighbors, ["low"], "left", most_rows=num_edges
    ).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and all its lower neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(
        F.min("low").alias("lowest"), F.count("*").alias("degree")
    )
    is_min_neighbor = col("low") == col("lowest")
    new_high = when(is_min_neighbor, col("high")).otherwise(col("low"))
    return (
        salted_join(
            edges, min_neighbors, ["high"], weight="degree", most_rows=num_edges
        )
        .groupBy(new_high.alias("high"), col("lowest").alias("low"))
        .agg(bool_or(col("moved") | ~is_min_neighbor).alias("moved"))
    )


def bipartite_core(
    edges: DataFrame, left: str, right: str, min_links: int
) -> DataFrame:
    """Return the k-core of distinct ``edges``: the largest subgraph with every degree at least ``min_links``.

    Nodes below the minimum degree are pruned from alternating sides until none remain.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "core")
    edges, metrics = checkpointer.save(edges.select(left, right))
    max_degree = metrics["rows"]
    edges, _ = checkpointer.save(_with_degree(edges, left, "left_degree", max_degree))
    while True:
        # A join references its input twice, so only windows can be chained without doubling the query plan.
        for _ in range(
            1 if may_be_hot(max_degree) else _PRUNE_ITERATIONS_PER_CHECKPOINT
        ):
            edges = _with_degree(
                edges.filter(col("left_degree") >= min_links),
                right,
                "right_degree",
                max_degree,
            )
            edges = _with_degree(
                edges.filter(col("right_degree") >= min_links),
                left,
                "left_degree",
                max_degree,
            )
        edges, metrics = checkpointer.save(
            edges,
            weak=count_if(col("left_degree") < min_links),
            top_degree=F.max(greatest("left_degree", "right_degree")),
        )
        if not metrics["weak"]:
            return edges.select(left, right)
        max_degree = metrics["top_degree"]


def _with_degree(
    edges: DataFrame, node_col: str, degree_col: str, max_degree: int
) -> DataFrame:
    """Set ``degree_col`` to the degree of ``node_col``, using a salted join if skew is possible, else a window."""
    if not may_be_hot(max_degree):
        return edges.withColumn(
            degree_col, F.count("*").over(Window.partitionBy(node_col))
        )
    degrees = edges.groupBy(node_col).agg(F.count("*").alias(degree_col))
    return salted_join(edges.drop(degree_col), degrees, [node_col], weight=degree_col)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = RANK_TOLERANCE,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Dangling nodes distribute their score uniformly. That only rescales the solution of
    ``x = (1 - damping) + damping * P x``, so this system is iterated and the scores are normalized once.
    When an iteration changes no score by more than ``e * (1 - damping)``, every score has a relative error
    of at most ``e``. ``tolerance`` therefore bounds the relative error of each individual score.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    transitions, max_degree = _build_transition_weights(nodes, edges, damping)
    checkpointer = IterationCheckpointer(edges.sparkSession, "page-rank")
    score = col("score")
    is_loop = col("source") == col("target")
    next_score = (1 - damping + F.sum(col("share") * score)).alias("score")
    # Each node's self-loop carries its previous two scores forward.
    history = [
        F.max(when(is_loop, score)).alias("last"),
        F.max(when(is_loop, col("last"))).alias("last_but_one"),
    ]

    scores = nodes.select(
        col("node").alias("source"), lit(1.0).alias("score"), lit(1.0).alias("last")
    )
    for checkpoint_index in count():
        for _ in range(_RANK_ITERATIONS_PER_CHECKPOINT):
            contributions = salted_join(
                transitions,
                scores.hint("shuffle_hash"),
                ["source"],
                most_rows=max_degree,
            )
            scores = contributions.groupBy(col("target").alias("source")).agg(
                next_score, *history
            )
        scores, metrics = checkpointer.save(
            scores, total=F.sum(score), change=F.max(F.abs(score - col("last")))
        )
        # Use a tighter threshold because normalization can double the error.
        if (metrics["change"] or 0) <= (1 - damping) * tolerance / (2 + tolerance):
            break
        if checkpoint_index == 0:
            # The slowest error term decays by exactly the damping factor per iteration, so it can be subtracted
            # (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003).
            scores = scores.withColumn(
                "score", (score - damping**2 * col("last_but_one")) / (1 - damping**2)
            )
    return scores.select(
        col("source").alias("node"), (score / (metrics["total"] or 1.0)).alias("score")
    )


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> tuple[DataFrame, int]:
    """Return the damped transition weight of each edge and the maximum out-degree.

    Every node also gets a zero-weight self-loop so that it appears in the output of each iteration.
    """
    source_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("out_weight"), F.count("*").alias("degree")
    )
    transitions = salted_join(edges, source_stats, ["source"], weight="degree").select(
        "source",
        "target",
        (damping * col("weight") / col("out_weight")).alias("share"),
        "degree",
    )
    self_loops = nodes.select("node", "node", lit(0.0), lit(0))
    transitions, metrics = materialize_with_metrics(
        transitions.union(self_loops), "shares", top_degree=F.max("degree")
    )
    return transitions.drop("degree"), metrics["top_degree"] or 0
