"""Statistics and rankings over event-time windows. The output tables include windows that are still open."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, date_sub, explode

from martforge.functions.events import price_statistics
from martforge.functions.times import event_day, event_hour
from martforge.operators.dates import distinct_dates
from martforge.operators.mart import TOP_RANKS
from martforge.operators.prepare import drop_incomplete
from martforge.operators.ranking import top_ranked
from martforge.sources.store import TableStore
from martforge.streaming.jobs import StreamJob, store_sink
from martforge.streaming.lateness import (
    ALLOWED_DAYS_LATE,
    group_with_watermark,
    on_time_events,
    quarantine_sink,
)

HOURLY_TABLE = "hourly_categories"
HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, category_id bigint, total_events bigint, avg_price double,"
    " max_price double, min_price double"
)
TRENDING_TABLE = "trending"
TRENDING_SCHEMA = "window_start date, category_id bigint, product_id bigint, interactions bigint, rank int"
TRENDING_DAYS = 7


def hourly_category_stats(
    events: DataFrame, output: str, allowed_days: int = ALLOWED_DAYS_LATE
) -> StreamJob:
    """Maintain hourly price statistics per category at ``output``. Quarantine valid events that are not on time."""
    on_time_df = on_time_events(events, allowed_days).withColumn(
        "hour_start", event_hour()
    )
    hourly_stats = (
        group_with_watermark(
            on_time_df, "hour_start", ["category_id"], allowed_days + 1
        )
        .agg(count("*").alias("total_events"), *price_statistics())
        .drop("instant")
    )

    def upsert(store: TableStore, updates: DataFrame) -> None:
        store.upsert(HOURLY_TABLE, updates, ["hour_start", "category_id"])

    late_sink = quarantine_sink(drop_incomplete(events), output, allowed_days)
    return StreamJob(
        events.sparkSession,
        [store_sink(hourly_stats, output, upsert).outputMode("update"), late_sink],
    )


def read_hourly_category_stats(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly statistics as of the latest batch."""
    return TableStore(spark, output).read(HOURLY_TABLE, HOURLY_SCHEMA)


def trending_products(
    events: DataFrame,
    output: str,
    days: int = TRENDING_DAYS,
    top: int = TOP_RANKS,
    allowed_days: int = ALLOWED_DAYS_LATE,
) -> StreamJob:
    """Maintain each category's top products across all users at ``output``, over windows that slide by one day."""
    window_starts = array(*(date_sub(event_day(), offset) for offset in range(days)))
    on_time_df = on_time_events(events, allowed_days).withColumn(
        "window_start", explode(window_starts)
    )
    counts = (
        group_with_watermark(
            on_time_df,
            "window_start",
            ["category_id", "product_id"],
            allowed_days + days,
        )
        .agg(count("*").alias("interactions"))
        .drop("instant")
    )
    sink = store_sink(counts, output, partial(_merge_into_rankings, top=top))
    return StreamJob(events.sparkSession, [sink.outputMode("update")])


def read_trending_products(spark: SparkSession, output: str) -> DataFrame:
    """Read the product rankings as of the latest batch."""
    return TableStore(spark, output).read(TRENDING_TABLE, TRENDING_SCHEMA)


def _merge_into_rankings(store: TableStore, updates: DataFrame, top: int) -> None:
    """Recompute the rankings of the windows affected by ``updates``.

    Counts only increase, so a product can be in the new top N only if it was already there or its count
    changed. The window's other products do not need to be stored or read.
    """
    updates.persist()
    try:
        current_top = store.read(
            TRENDING_TABLE,
            TRENDING_SCHEMA,
            partitions=distinct_dates(updates, "window_start"),
        )
        candidates = (
            current_top.drop("rank")
            .unionByName(updates)
            .groupBy("window_start", "category_id", "product_id")
            .agg(F.max("interactions").alias("interactions"))
        )
        ranked = top_ranked(
            candidates, ["window_start", "category_id"], "interactions", top
        )
        store.replace_partitions(TRENDING_TABLE, ranked, partition_by="window_start")
    finally:
        updates.unpersist()
