"""Purchase propensity per session, scored at the first cart event."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    log1p,
    stack,
    struct,
    when,
)

from martforge.functions.events import CART, PURCHASE, is_finite, is_event_type
from martforge.functions.times import epoch_hours, midnight
from martforge.models.regression import fit_logistic_regression
from martforge.operators.ordered import with_running_aggregates
from martforge.operators.prepare import filter_session_events
from martforge.sources.scratch import materialize


def score_carts(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the ``probability`` of a later purchase for each session whose first cart is at or after ``cutoff``.

    The model is trained on events before the cutoff and uses only features known at cart time: the cart
    price and the user's conversion history. ``purchased`` holds the actual outcome.
    """
    sessions = materialize(
        _with_user_history(_aggregate_sessions(events, cutoff)), "cart-sessions"
    )
    is_train = col("cart_time") < midnight(cutoff)
    score = fit_logistic_regression(
        sessions.filter(is_train),
        _build_features(),
        _is_after_cart("last_known_purchase"),
    )
    return sessions.filter(~is_train).select(
        "user_id",
        "user_session",
        "cart_time",
        _is_after_cart("last_purchase").alias("purchased"),
        score.alias("probability"),
    )


def _aggregate_sessions(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the first cart event and the purchase timestamps for each session with a cart or purchase."""
    time, price = col("event_time"), col("price")
    clean_price = when(is_finite(price) & (price > 0), price).otherwise(0.0)
    purchase_time = when(is_event_type(PURCHASE), time)
    first_cart = F.min(
        when(
            is_event_type(CART),
            struct(time.alias("cart_time"), clean_price.alias("cart_price")),
        )
    )
    return (
        filter_session_events(events)
        .filter(is_event_type(CART, PURCHASE))
        .groupBy("user_id", "user_session")
        .agg(
            first_cart.alias("cart"),
            F.min(purchase_time).alias("first_purchase"),
            F.max(purchase_time).alias("last_purchase"),
            F.max(when(time < midnight(cutoff), purchase_time)).alias(
                "last_known_purchase"
            ),
        )
        .select("*", "cart.*")
        .drop("cart")
    )


def _with_user_history(sessions: DataFrame) -> DataFrame:
    """Return cart sessions with the user's running counts of cart and purchase sessions as of cart time."""
    time, is_cart = col("at"), col("is_cart")
    milestones = stack(
        lit(2), lit(True), "cart_time", lit(False), "first_purchase"
    ).alias("is_cart", "at")
    timeline = materialize(
        sessions.select("*", milestones).filter(time.isNotNull()), "milestones"
    )
    indicators = {
        "cart_sessions": is_cart.cast("int"),
        "buying_sessions": (~is_cart).cast("int"),
    }
    return with_running_aggregates(
        timeline, ["user_id"], time, epoch_hours(time), F.sum, indicators
    ).filter(is_cart)


def _build_features() -> list[Column]:
    converted = col("buying_sessions")
    abandoned = greatest(col("cart_sessions") - 1 - converted, lit(0))
    return [
        log1p("cart_price"),
        log((converted + 2) / (abandoned + 2)),
        1 / col("cart_sessions"),
    ]


def _is_after_cart(purchase_time_col: str) -> Column:
    return coalesce(col(purchase_time_col) > col("cart_time"), lit(False))
