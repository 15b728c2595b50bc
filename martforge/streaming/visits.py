"""Sessionize user events into visits by inactivity gap, ignoring the session token."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, when

from martforge.functions.events import PURCHASE, is_event_type
from martforge.functions.times import epoch_micros
from martforge.streaming.jobs import StreamJob
from martforge.streaming.lateness import ALLOWED_DAYS_LATE, on_time_events
from martforge.streaming.settling import read_finalized_and_open, finalizing_sink

INACTIVITY_GAP = timedelta(minutes=30)

_VISITS_SCHEMA = (
    "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, events bigint, purchases bigint,"
    " spend double"
)


def visits(
    events: DataFrame,
    output: str,
    silence: timedelta = INACTIVITY_GAP,
    allowed_days: int = ALLOWED_DAYS_LATE,
) -> StreamJob:
    """Maintain each user's visits at ``output``. An inactivity gap longer than ``silence`` ends a visit.

    Visits have no maximum duration, and a late-arriving event may merge two visits into one.
    """
    is_purchase = is_event_type(PURCHASE)
    single_event_visits = on_time_events(events, allowed_days).select(
        "user_id",
        col("event_time").alias("visit_start"),
        col("event_time").alias("visit_end"),
        lit(1).alias("events"),
        when(is_purchase, 1).otherwise(0).alias("purchases"),
        when(is_purchase, col("price")).otherwise(0.0).alias("spend"),
        "load_date",
    )
    open_until = col("visit_end") + lit(silence)
    sink = finalizing_sink(
        single_event_visits,
        output,
        partial(_merge_visits, silence=silence),
        open_until,
        allowed_days,
    )
    return StreamJob(events.sparkSession, [sink])


def read_visits(spark: SparkSession, output: str) -> DataFrame:
    """Read all visits, including those still open."""
    return read_finalized_and_open(spark, output, _VISITS_SCHEMA)


def _merge_visits(pieces: DataFrame, silence: timedelta) -> DataFrame:
    """Merge each user's partial visits that are at most ``silence`` apart.

    Partial visits that start in the same time bucket of width ``silence`` always belong to one visit, so they are
    pre-aggregated before the shuffle. The window then processes at most one row per bucket, even for skewed users.
    """
    time_bucket = floor(
        epoch_micros(col("visit_start")) / (silence / timedelta(microseconds=1))
    )
    agg_exprs = [
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        *(F.sum(name).alias(name) for name in ("events", "purchases", "spend")),
    ]
    user_window = Window.partitionBy("user_id").orderBy("visit_start")
    prev_max_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.groupBy("user_id", time_bucket)
        .agg(*agg_exprs)
        .withColumn("follows_gap", col("visit_start") > prev_max_end + lit(silence))
        .withColumn("visit_no", count_if("follows_gap").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(*agg_exprs)
        .drop("visit_no")
    )
