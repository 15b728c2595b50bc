"""Running totals over the full history. Late rows are never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, struct, when

from martforge.operators.mart import HEAVY_THRESHOLD, TOP_RANKS
from martforge.operators.prepare import drop_incomplete
from martforge.plans.incremental import merge_into_mart
from martforge.plans.mart import prepare_mart_input
from martforge.sources.store import TableStore
from martforge.streaming.jobs import StreamJob, store_sink
from martforge.telemetry.applications import app_totals

PROFILES_TABLE = "profiles"
PROFILES_SCHEMA = "user_id bigint, user_events bigint, unique_categories bigint, avg_check double, last_seen timestamp_ntz"
ALERTS_TABLE = "alerts"
ALERTS_SCHEMA = "user_id bigint, heavy_since date, events_by_then bigint"
APP_TOTALS_TABLE = "app_totals"
APP_TOTALS_SCHEMA = (
    "app_id string, total_stages bigint, completed_stages bigint, shuffle_read_mb double,"
    " shuffle_write_mb double, total_jobs bigint, succeeded_jobs bigint"
)


def live_mart(
    events: DataFrame,
    output: str,
    threshold: int = HEAVY_THRESHOLD,
    top: int = TOP_RANKS,
) -> StreamJob:
    """Incrementally update the mart at ``output`` from a stream of raw events."""
    merge_batch = partial(merge_into_mart, threshold=threshold, top=top)
    return StreamJob(
        events.sparkSession,
        [store_sink(prepare_mart_input(events), output, merge_batch)],
    )


def live_user_profiles(events: DataFrame, output: str) -> StreamJob:
    """Upsert the profiles of each batch's users into the ``profiles`` table at ``output``."""
    valid_events = drop_incomplete(events).select(
        "user_id", "category_id", "price", "event_time"
    )
    return StreamJob(
        events.sparkSession, [store_sink(valid_events, output, _merge_into_profiles)]
    )


def read_user_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Read the user profiles as of the latest batch."""
    return TableStore(spark, output).read(PROFILES_TABLE, PROFILES_SCHEMA)


def _merge_into_profiles(store: TableStore, events: DataFrame) -> None:
    """Update profiles from (user, category) totals, which give exact category counts without a set per user."""
    key_cols = ["user_id", "category_id"]
    batch_totals = events.groupBy(*key_cols).agg(
        count("*").alias("events"),
        F.sum("price").alias("price_sum"),
        F.max("event_time").alias("last_seen"),
    )
    existing_totals = store.look_up(
        "totals", events.select("user_id"), batch_totals.schema
    )
    merged_totals = (
        existing_totals.unionByName(batch_totals)
        .groupBy(*key_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("events", "price_sum")),
            F.max("last_seen").alias("last_seen"),
        )
    )
    updated_totals = store.upsert("totals", merged_totals, key_cols)
    profiles = updated_totals.groupBy("user_id").agg(
        F.sum("events").alias("user_events"),
        count("*").alias("unique_categories"),
        (F.sum("price_sum") / F.sum("events")).alias("avg_check"),
        F.max("last_seen").alias("last_seen"),
    )
    store.upsert(PROFILES_TABLE, profiles, ["user_id"])


def heavy_user_alerts(
    events: DataFrame, output: str, threshold: int = HEAVY_THRESHOLD
) -> StreamJob:
    """Append one alert per user to ``alerts`` at ``output`` when their event count first exceeds ``threshold``.

    Deliveries must arrive in ``load_date`` order and must not span batches. A batch may contain any number of them.
    """
    valid_df = drop_incomplete(events).select("user_id", "load_date")
    return StreamJob(
        events.sparkSession,
        [store_sink(valid_df, output, partial(_raise_alerts, threshold=threshold))],
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts emitted so far."""
    return TableStore(spark, output).read(ALERTS_TABLE, ALERTS_SCHEMA)


def _raise_alerts(store: TableStore, events: DataFrame, threshold: int) -> None:
    daily_counts = events.groupBy("user_id", "load_date").agg(
        count("*").alias("events")
    )
    existing_totals = store.look_up(
        "users", events.select("user_id"), daily_counts.schema
    ).select("user_id", "events")
    # A user's stored total has a null load_date, so it sorts first. The window processes one row per delivery.
    running_sum = F.sum("events").over(
        Window.partitionBy("user_id").orderBy(asc_nulls_first("load_date"))
    )
    is_new = col("load_date").isNotNull()
    cumulative_events = col("events_by_then")
    crosses_threshold = (
        is_new
        & (cumulative_events > threshold)
        & (cumulative_events - col("events") <= threshold)
    )
    alert = when(
        crosses_threshold,
        struct(col("load_date").alias("heavy_since"), cumulative_events),
    )
    updated_users = (
        daily_counts.unionByName(existing_totals, allowMissingColumns=True)
        .withColumn("events_by_then", running_sum)
        .filter(is_new)
        .groupBy("user_id")
        .agg(F.max(cumulative_events).alias("events"), F.max(alert).alias("alert"))
    )
    updated_users = store.upsert("users", updated_users, ["user_id"])
    store.append(
        ALERTS_TABLE,
        updated_users.filter(col("alert").isNotNull()).select("user_id", "alert.*"),
    )


def live_app_totals(stages: DataFrame, jobs: DataFrame, output: str) -> StreamJob:
    """Upsert the totals of each batch's applications into the ``app_totals`` table at ``output``."""

    def upsert(store: TableStore, updates: DataFrame) -> None:
        store.upsert(APP_TOTALS_TABLE, updates, ["app_id"])

    return StreamJob(
        stages.sparkSession,
        [store_sink(app_totals(stages, jobs), output, upsert).outputMode("update")],
    )


def read_app_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the application totals as of the latest batch."""
    return TableStore(spark, output).read(APP_TOTALS_TABLE, APP_TOTALS_SCHEMA)
