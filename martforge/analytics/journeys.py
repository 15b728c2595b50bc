"""Customer journey analytics: conversion funnel, cart abandonment and last-view attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from martforge.functions.events import (
    CART,
    PURCHASE,
    REMOVE_FROM_CART,
    VIEW,
    is_event_type,
)
from martforge.functions.times import MICROS_PER_SECOND, epoch_hours, epoch_micros
from martforge.operators.expand import repeat_rows
from martforge.operators.joins import lookup_join
from martforge.operators.mart import HEAVY_THRESHOLD, mark_heavy
from martforge.operators.ordered import with_running_aggregates
from martforge.operators.prepare import filter_session_events, filter_timestamped
from martforge.sources.scratch import materialize

_JOURNEY_KEY = ("user_id", "user_session", "category_id", "product_id")


def build_conversion_funnel(
    events: DataFrame, threshold: int = HEAVY_THRESHOLD
) -> DataFrame:
    """Count viewed, carted and bought journeys per category, split by heavy and non-heavy users.

    A journey is one user's events on one product in one session. It counts as carted if a cart event occurs at or
    after its first view, and as bought if a purchase occurs at or after such a cart event.
    """
    funnel_events = filter_session_events(events).filter(
        is_event_type(VIEW, CART, PURCHASE)
    )
    first_view = col("first_view")
    last_purchase = col("last_purchase")
    journeys = (
        mark_heavy(funnel_events, events, threshold)
        .groupBy(*_JOURNEY_KEY, "is_heavy")
        .agg(
            F.min(_event_time_if_type(VIEW)).alias("first_view"),
            F.min(_event_time_if_type(CART)).alias("first_cart"),
            F.max(_event_time_if_type(CART)).alias("last_cart"),
            F.max(_event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
        .filter(first_view.isNotNull())
    )

    def is_converted(cart_time_col: str) -> Column:
        return col(cart_time_col).between(first_view, last_purchase)

    # These four timestamps classify nearly every journey. The exception is when the first cart event is too early
    # and the last too late, as one in between may convert. Only those few keep their key and join back to the events.
    is_ambiguous = (col("first_cart") < first_view) & (col("last_cart") > last_purchase)
    journey_details = struct(
        "user_id", "user_session", "product_id", "first_view", "last_purchase"
    )
    stage_counts = journeys.groupBy(
        "category_id",
        "is_heavy",
        when(is_ambiguous, journey_details).alias("undecided"),
    ).agg(
        count("*").alias("viewed"),
        count_if(col("last_cart") >= first_view).alias("carted"),
        count_if(is_converted("first_cart") | is_converted("last_cart")).alias(
            "bought"
        ),
    )
    stage_counts = materialize(stage_counts, "funnel")
    ambiguous_journeys = stage_counts.filter(col("undecided").isNotNull()).select(
        "category_id", "is_heavy", "undecided.*"
    )
    resolved_conversions = (
        lookup_join(
            funnel_events.filter(is_event_type(CART)), ambiguous_journeys, _JOURNEY_KEY
        )
        .filter(is_converted("event_time"))
        .select(*_JOURNEY_KEY, "is_heavy", lit(1).alias("bought"))
        .distinct()
    )
    return (
        stage_counts.unionByName(resolved_conversions, allowMissingColumns=True)
        .groupBy("category_id", "is_heavy")
        .agg(*(F.sum(stage).alias(stage) for stage in ("viewed", "carted", "bought")))
        .withColumn("cart_rate", col("carted") / col("viewed"))
        .withColumn("buy_rate", try_divide("bought", "carted"))
    )


def find_abandoned_carts(events: DataFrame) -> DataFrame:
    """Find sessions that ended with products in the cart, valuing each product at its latest add-to-cart price.

    A product is abandoned if no purchase or removal occurs at or after its latest cart event.
    """
    latest_cart = F.max(when(is_event_type(CART), struct("event_time", "price")))
    return (
        filter_session_events(events)
        .filter(is_event_type(CART, PURCHASE, REMOVE_FROM_CART))
        .groupBy("user_id", "user_session", "product_id")
        .agg(
            latest_cart.alias("cart"),
            F.max(_event_time_if_type(PURCHASE, REMOVE_FROM_CART)).alias("emptied"),
        )
        .filter(col("emptied").isNull() | (col("emptied") < col("cart.event_time")))
        .groupBy("user_id", "user_session")
        .agg(
            count("*").alias("products_left"),
            F.sum("cart.price").alias("cart_value"),
            F.max("cart.event_time").alias("last_cart_time"),
        )
    )


def match_last_views(events: DataFrame) -> DataFrame:
    """Match each purchase to the buyer's latest view of the product at or before it, with no lookback limit.

    This is an as-of join. Views and purchases are aggregated to one row per user, product, timestamp and
    price, and the latest view is forward-filled. For views with the same timestamp, the highest price is used.
    """
    join_keys = ["user_id", "product_id"]
    event_time = col("event_time")
    views_and_purchases = filter_timestamped(events).filter(
        is_event_type(VIEW, PURCHASE)
    )
    purchased_pairs = (
        views_and_purchases.filter(is_event_type(PURCHASE))
        .select(*join_keys)
        .distinct()
    )
    timeline = (
        lookup_join(views_and_purchases, purchased_pairs, join_keys, "left_semi")
        .groupBy(*join_keys, "event_time", "price")
        .agg(
            bool_or(is_event_type(VIEW)).alias("viewed"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
    )
    view = when(
        col("viewed"),
        struct(event_time.alias("view_time"), col("price").alias("view_price")),
    )
    matches = with_running_aggregates(
        materialize(timeline, "moments"),
        join_keys,
        event_time,
        epoch_hours(event_time),
        F.max,
        {"view": view},
    )
    seconds_to_buy = (
        epoch_micros(event_time) - epoch_micros(col("view.view_time"))
    ) / MICROS_PER_SECOND
    return repeat_rows(
        matches, col("purchases"), "copy_no", spread_by="event_time"
    ).select(
        *join_keys,
        event_time.alias("purchase_time"),
        col("price").alias("purchase_price"),
        "view.*",
        seconds_to_buy.alias("seconds_to_buy"),
    )


def _event_time_if_type(*event_types: str) -> Column:
    return when(is_event_type(*event_types), col("event_time"))
