"""Data quality checks for issues that would distort the mart: faulty deliveries, price outliers and crawlers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, floor, sequence, when

from martforge.functions.events import (
    PURCHASE,
    days_late,
    is_complete,
    is_number,
    is_event_type,
)
from martforge.functions.times import MICROS_PER_SECOND, epoch_micros
from martforge.functions.units import coalesce_zero
from martforge.operators.joins import salted_join
from martforge.operators.mart import HEAVY_THRESHOLD, cohort_activity, heavy_users
from martforge.operators.ordered import compute_median_bounds
from martforge.operators.prepare import filter_timestamped
from martforge.sources.scratch import materialize
from martforge.sources.tables import EVENT_FIELDS

OUTLIER_FACTOR = 5
BURST_SECONDS = 60
BURST_EVENTS = 30

_BURST_WINDOWS_PER_BUCKET = 30


def audit_deliveries(raw_events: DataFrame) -> DataFrame:
    """Count the rows dropped by cleaning (by reason), late rows and duplicates in each delivery of raw events.

    A row can fail several checks. Rows that match on every column except ``load_date`` represent the same event;
    one row in the earliest delivery counts as the original and the rest count as duplicates.
    """
    counts = raw_events.groupBy("load_date").agg(
        count("*").alias("total_rows"),
        count_if(col("user_id").isNull()).alias("no_user"),
        count_if(col("product_id").isNull()).alias("no_product"),
        count_if(col("category_id").isNull()).alias("no_category"),
        count_if(~is_number(col("price"))).alias("no_price"),
        count_if(is_complete()).alias("clean_rows"),
        count_if(is_complete() & (col("price") <= 0)).alias("nonpositive_prices"),
        count_if(days_late() > 0).alias("late_rows"),
    )
    first_deliveries = raw_events.groupBy(*EVENT_FIELDS).agg(
        F.min("load_date").alias("load_date")
    )
    original_counts = first_deliveries.groupBy("load_date").agg(
        count("*").alias("originals")
    )
    return (
        counts.join(original_counts, "load_date", "left")
        .withColumn("repeated_rows", col("total_rows") - coalesce_zero("originals"))
        .drop("originals")
    )


def find_price_outliers(events: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find product prices that are ``nonpositive``, or ``too_high`` or ``too_low`` by more than ``factor`` times.

    Prices are compared with the exact lower median of the product's positive prices, weighted by event count.
    """
    price = col("price")
    median = col("median_price")
    price_counts = materialize(
        events.groupBy("product_id", "price").agg(count("*").alias("events")), "prices"
    )
    medians = compute_median_bounds(
        price_counts.filter(price > 0), ["product_id"], "price", "events"
    ).select("product_id", col("lower_middle").alias("median_price"))
    reason = (
        when(price <= 0, "nonpositive")
        .when(price > factor * median, "too_high")
        .when(factor * price < median, "too_low")
    )
    return (
        salted_join(price_counts, medians, ["product_id"], "left")
        .select("product_id", "price", "median_price", "events", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def flag_suspected_crawlers(
    events: DataFrame,
    threshold: int = HEAVY_THRESHOLD,
    burst_seconds: int = BURST_SECONDS,
    burst_events: int = BURST_EVENTS,
) -> DataFrame:
    """Compute each heavy user's peak event rate and set ``is_suspect`` for those with a burst and no purchases."""
    user_totals = events.groupBy("user_id").agg(
        count("*").alias("user_events"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
    )
    cohort = materialize(heavy_users(user_totals, threshold), "cohort")
    peaks = _count_peak_events(
        cohort_activity(filter_timestamped(events), cohort),
        burst_seconds * MICROS_PER_SECOND,
    )
    peak_events = coalesce_zero("peak")
    return cohort.join(peaks, "user_id", "left").select(
        *cohort.columns,
        peak_events.alias("peak_minute_events"),
        ((peak_events >= burst_events) & (col("purchases") == 0)).alias("is_suspect"),
    )


def _count_peak_events(events: DataFrame, window_micros: int) -> DataFrame:
    """Return each user's maximum event count in any half-open sliding window of ``window_micros``.

    Each user's events are split into time buckets that overlap the previous bucket by one window length. A
    window's count is the difference of two running sums, which takes a single pass regardless of event density.
    """
    event_micros = col("at")
    bucket_micros = window_micros * _BURST_WINDOWS_PER_BUCKET
    event_counts = (
        events.groupBy("user_id", "event_time")
        .count()
        .withColumn("at", epoch_micros(col("event_time")))
    )
    bucket_ids = sequence(
        floor(event_micros / bucket_micros),
        floor((event_micros + window_micros) / bucket_micros),
    )
    bucket_window = Window.partitionBy("user_id", "slice").orderBy("at")
    running_count = F.sum("count").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    count_before_window = F.sum("count").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -window_micros)
    )
    return (
        event_counts.withColumn("slice", explode(bucket_ids))
        .withColumn("in_span", running_count - coalesce_zero(count_before_window))
        .groupBy("user_id")
        .agg(F.max("in_span").alias("peak"))
    )
