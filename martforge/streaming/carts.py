"""Cart conversions: a cart converts when the same user purchases the same product within an hour.

A stream-stream join would pair every cart with every purchase in the window. Instead, events are
aggregated to one row per user, product and timestamp, and matched in a single ordered pass.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from martforge.functions.events import CART, PURCHASE, is_event_type
from martforge.functions.times import epoch_hours, epoch_micros
from martforge.operators.ordered import with_running_aggregates
from martforge.streaming.jobs import StreamJob
from martforge.streaming.lateness import ALLOWED_DAYS_LATE, on_time_events
from martforge.streaming.settling import read_finalized_and_open, finalizing_sink

CONVERSION_WINDOW = timedelta(hours=1)

_USER_PRODUCT_KEY = ("user_id", "product_id")
_CART_STATE_SCHEMA = (
    "user_id bigint, product_id bigint, event_time timestamp_ntz, carted boolean, bought boolean,"
    " purchase_time timestamp_ntz"
)


def cart_conversions(
    events: DataFrame,
    output: str,
    within: timedelta = CONVERSION_WINDOW,
    allowed_days: int = ALLOWED_DAYS_LATE,
) -> StreamJob:
    """Build a job that writes each distinct cart event and its first matching purchase to ``output``.

    A purchase matches from the cart time up to ``within`` later, inclusive. One purchase may convert
    several carts, across sessions, and may arrive before them.
    """
    funnel_events = on_time_events(events, allowed_days).filter(
        is_event_type(CART, PURCHASE)
    )
    event_flags = funnel_events.select(
        *_USER_PRODUCT_KEY,
        "event_time",
        is_event_type(CART).alias("carted"),
        is_event_type(PURCHASE).alias("bought"),
        "load_date",
    )
    window_end = col("event_time") + lit(within)
    sink = finalizing_sink(
        event_flags,
        output,
        partial(_match_purchases, within=within),
        window_end,
        allowed_days,
    )
    return StreamJob(events.sparkSession, [sink])


def read_cart_conversions(spark: SparkSession, output: str) -> DataFrame:
    """Read all carts processed so far, including open ones that a late-arriving purchase could still convert."""
    carts = read_finalized_and_open(spark, output, _CART_STATE_SCHEMA).filter("carted")
    converted = col("purchase_time").isNotNull().alias("converted")
    return carts.select(
        *_USER_PRODUCT_KEY,
        col("event_time").alias("cart_time"),
        "purchase_time",
        converted,
    )


def _match_purchases(steps: DataFrame, within: timedelta) -> DataFrame:
    ts = col("event_time")
    purchase_time = col("purchase_time")
    flags = steps.groupBy(*_USER_PRODUCT_KEY, "event_time").agg(
        *(bool_or(name).alias(name) for name in ("carted", "bought"))
    )
    # In descending time order, the running minimum purchase time is the next purchase.
    purchase_columns = {"purchase_time": when(col("bought"), ts)}
    matched = with_running_aggregates(
        flags,
        _USER_PRODUCT_KEY,
        -epoch_micros(ts),
        -epoch_hours(ts),
        F.min,
        purchase_columns,
    )
    return matched.withColumn(
        "purchase_time", when(purchase_time <= ts + lit(within), purchase_time)
    )
