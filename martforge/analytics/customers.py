"""Customer analytics: cohort retention and RFM scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from martforge.functions.events import PURCHASE, is_finite, is_event_type
from martforge.functions.times import event_day, event_week
from martforge.operators.ordered import log_bucket, with_running_aggregates
from martforge.operators.prepare import filter_timestamped
from martforge.sources.scratch import materialize_with_metrics

SCORE_LEVELS = 5

_MAX_CENTS = 2**63 - 1


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention by cohort, where a user's cohort is their first active week.

    Each window partition has one row per week, so its size is bounded by the number of weeks.
    """
    active_weeks = (
        filter_timestamped(events)
        .select("user_id", event_week().alias("week"))
        .distinct()
    )
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_users"))
        # Every user is active in their first week, so the maximum weekly count is the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def compute_rfm_scores(events: DataFrame, num_levels: int = SCORE_LEVELS) -> DataFrame:
    """Score each buyer from 1 to ``num_levels`` on recency, frequency (days with a purchase) and spend.

    Scores increase with the fraction of buyers who rank strictly lower, so ties get the same score. Recency is
    relative to the latest purchase across all buyers. Prices and total spend in cents are clamped to the 64-bit
    range, so an extreme price affects only that buyer's total.
    """

    def clamp_to_long(amount: Column) -> Column:
        return greatest(lit(-_MAX_CENTS), least(amount, lit(_MAX_CENTS)))

    price_cents = clamp_to_long(col("price")).cast("decimal(22, 2)") * 100
    buyers = (
        filter_timestamped(events)
        .filter(is_event_type(PURCHASE) & is_finite(col("price")))
        .groupBy("user_id")
        .agg(
            F.max(event_day()).alias("last_day"),
            count_distinct(event_day()).alias("purchase_days"),
            clamp_to_long(F.sum(price_cents)).cast("long").alias("spend_cents"),
        )
    )
    buyers, metrics = materialize_with_metrics(
        buyers, "buyers", last_day=F.max("last_day")
    )
    recency = datediff(lit(metrics["last_day"]), "last_day")
    measures = {
        "r_score": -recency.cast("long"),
        "f_score": col("purchase_days"),
        "m_score": col("spend_cents"),
    }
    thresholds = _compute_score_thresholds(buyers, measures, num_levels)

    def compute_score(name: str) -> Column:
        return sum(
            (
                (measures[name] > threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            lit(1),
        ).alias(name)

    return buyers.select(
        "user_id",
        recency.alias("recency_days"),
        "purchase_days",
        "spend_cents",
        *map(compute_score, measures),
    )


def _compute_score_thresholds(
    buyers: DataFrame, measures: dict[str, Column], num_levels: int
) -> dict[str, list[int]]:
    """Compute the exact quantiles of each measure that a buyer must exceed to reach the next score level.

    Scoring then only compares against these few thresholds, which avoids sorting or ranking the buyers.
    """
    value = col("merit")
    unpivoted = buyers.withColumns(measures).unpivot(
        [], list(measures), "score", "merit"
    )
    histogram = unpivoted.groupBy("score", "merit").count()
    cumulative_counts = with_running_aggregates(
        histogram,
        ["score"],
        value,
        log_bucket(value),
        F.sum,
        {"seen": col("count")},
        totals=True,
    )
    quantile_conditions = (
        num_levels * col("seen") >= level * col("seen_total")
        for level in range(1, num_levels)
    )
    quantiles = (F.min(when(condition, value)) for condition in quantile_conditions)
    return dict(cumulative_counts.groupBy("score").agg(array(*quantiles)).collect())
