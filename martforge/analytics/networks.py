"""Graph analytics on events: linked accounts, product PageRank and the buyer-product k-core."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, nullif, when

from martforge.functions.events import PURCHASE, VIEW, is_event_type
from martforge.functions.times import epoch_hours
from martforge.functions.units import total
from martforge.operators.graphs import bipartite_core, connected_components, page_rank
from martforge.operators.joins import lookup_join, salted_join
from martforge.operators.mart import HEAVY_THRESHOLD, user_activity
from martforge.operators.ordered import with_previous
from martforge.operators.prepare import filter_session_events
from martforge.sources.scratch import materialize

MIN_CORE_DEGREE = 3


def group_linked_accounts(
    events: DataFrame, threshold: int = HEAVY_THRESHOLD
) -> DataFrame:
    """Group accounts into connected components, linked directly or transitively by shared sessions.

    A group's id is its smallest user id. A group can be heavy even if none of its accounts is.
    """
    session_users = events.filter(col("user_session").isNotNull()).select(
        "user_session", "user_id"
    )
    # Linking each account to the session's smallest user id connects them all without generating every pair.
    shared_sessions = (
        session_users.groupBy("user_session")
        .agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
        .filter(col("first") != col("last"))
        .drop("last")
    )
    edges = lookup_join(session_users, shared_sessions, ["user_session"])
    components = connected_components(
        edges.select(col("user_id").alias("a"), col("first").alias("b"))
    )

    members = (
        user_activity(events)
        .join(components, col("user_id") == col("node"), "left")
        .select(
            "user_id", coalesce("component", "user_id").alias("group_id"), "user_events"
        )
    )
    members = materialize(members, "group-members")
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_users"),
        F.sum("user_events").alias("group_events"),
        (F.sum("user_events") > threshold).alias("group_is_heavy"),
    )
    return salted_join(
        members.drop("user_events"), group_stats, ["group_id"], weight="group_users"
    )


def compute_product_pagerank(events: DataFrame) -> DataFrame:
    """Compute PageRank for viewed products over the transitions between consecutive views in a session.

    Views with the same timestamp are ordered by product id. The scores sum to 1.
    """
    session_keys = ["user_id", "user_session"]
    order_cols = ["event_time", "product_id"]
    views = (
        filter_session_events(events)
        .filter(is_event_type(VIEW))
        .select(*session_keys, *order_cols)
        .distinct()
    )
    lagged_views = with_previous(
        views,
        session_keys,
        order_cols,
        epoch_hours(col("event_time")),
        "product_id",
        "previous",
    )
    # Keep views that are not transitions, with a null source, so that every viewed product appears in this table.
    source = nullif("previous", "product_id").alias("source")
    view_counts = lagged_views.groupBy(source, col("product_id").alias("target")).agg(
        count("*").alias("weight")
    )
    view_counts = materialize(view_counts, "moves")
    edges = view_counts.filter(col("source").isNotNull())

    edge_weight = when(col("source").isNotNull(), col("weight"))
    incoming = view_counts.select(
        col("target").alias("node"), edge_weight.alias("moves_in")
    )
    outgoing = edges.select(col("source").alias("node"), edge_weight.alias("moves_out"))
    endpoints = incoming.unionByName(outgoing, allowMissingColumns=True)
    products = endpoints.groupBy("node").agg(
        *(total(name).alias(name) for name in ("moves_in", "moves_out"))
    )
    return products.join(
        page_rank(products.select("node"), edges), "node"
    ).withColumnRenamed("node", "product_id")


def find_purchase_k_core(
    events: DataFrame, min_degree: int = MIN_CORE_DEGREE
) -> DataFrame:
    """Find the buyer-product k-core: the largest subgraph in which every node has at least ``min_degree`` edges."""
    purchases = (
        events.filter(is_event_type(PURCHASE))
        .select("user_id", "product_id")
        .distinct()
    )
    core_edges = bipartite_core(purchases, "user_id", "product_id", min_degree)
    members = core_edges.toDF("user", "product").unpivot(
        [], None, "member_kind", "member_id"
    )
    return members.groupBy("member_kind", "member_id").agg(
        count("*").alias("core_links")
    )
