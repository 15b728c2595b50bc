"""Incremental table updates from daily deliveries, without reprocessing earlier ones.

Each ``merge_*`` function merges one batch of raw events into a store's tables. The caller commits:
:func:`apply_deliveries` for scheduled runs, or a streaming query for continuous ones. The result matches
a full recomputation regardless of how the events are batched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when
from pyspark.sql.types import StructType

from martforge.functions.events import mean_price, merged_price_totals, price_totals
from martforge.functions.times import event_day
from martforge.operators import mart as steps
from martforge.operators.dates import distinct_dates
from martforge.operators.joins import lookup_join
from martforge.operators.mart import HEAVY_THRESHOLD, MART_SCHEMA, TOP_RANKS
from martforge.operators.prepare import drop_incomplete, filter_timestamped
from martforge.plans.mart import MART_TABLE, prepare_mart_input
from martforge.sources.scratch import materialize, scratch_scope
from martforge.sources.store import TableStore

MergeFn = Callable[[TableStore, DataFrame], None]

DAILY_TABLE = "daily_categories"
DAILY_SCHEMA = (
    "event_day date, category_id bigint, total_events bigint, users bigint, avg_price double,"
    " max_price double, min_price double, last_load_date date"
)
CATALOG_TABLE = "catalog"
CATALOG_SCHEMA = (
    "product_id bigint, category_id bigint, brand string, price double, first_seen timestamp_ntz,"
    " last_seen timestamp_ntz, brand_seen timestamp_ntz"
)

_PRODUCT_KEY = ("category_id", "product_id")


def apply_deliveries(
    events: DataFrame, load_dates: Iterable[date], output: str, merge_fn: MergeFn
) -> list[date]:
    """Merge unprocessed deliveries in full into the store at ``output`` and return their load dates.

    Only those deliveries are read from ``events``. Their dates are committed atomically with the tables, so
    reruns are idempotent and an interrupted run leaves the previous tables intact.
    """
    store = TableStore(events.sparkSession, output)
    applied_dates = {
        date.fromisoformat(day) for day in store.progress.get("deliveries", [])
    }
    new_dates = sorted(set(load_dates) - applied_dates)
    if new_dates:
        with scratch_scope(events.sparkSession):
            merge_fn(store, events.filter(col("load_date").isin(new_dates)))
        store.progress["deliveries"] = [
            day.isoformat() for day in sorted(applied_dates.union(new_dates))
        ]
        store.commit()
    return new_dates


def merge_into_mart(
    store: TableStore,
    batch: DataFrame,
    threshold: int = HEAVY_THRESHOLD,
    top: int = TOP_RANKS,
) -> None:
    """Merge a batch into the stored user, product and category totals, and rewrite the mart.

    Only the users and products affected by the batch are looked up and written. Per-product totals of non-heavy
    users are appended to ``pending``, which is read only to backfill the earlier events of users who have just
    crossed the threshold. Demand never decreases, so only the previous top products and those whose demand
    changed need to be reranked.
    """
    if store.progress.setdefault("threshold", threshold) != threshold:
        raise ValueError(
            f"the totals in {store.root} were kept for a threshold of {store.progress['threshold']}"
        )
    batch_totals = (
        prepare_mart_input(batch).groupBy("user_id", *_PRODUCT_KEY).agg(*price_totals())
    )
    batch_totals = materialize(batch_totals, "batch-totals")
    demand = _increment_counts(
        store,
        "demand",
        _update_users_and_get_demand_delta(store, batch_totals, threshold),
        _PRODUCT_KEY,
        "whale_interactions",
    )

    stored_candidates = (
        store.read(MART_TABLE, MART_SCHEMA)
        if top <= store.progress.get("top", top)
        else store.read("demand")
    )
    store.progress["top"] = top
    candidates = (
        stored_candidates.unionByName(demand, allowMissingColumns=True)
        .groupBy(*_PRODUCT_KEY)
        .agg(F.max("whale_interactions").alias("whale_interactions"))
    )
    category_deltas = batch_totals.drop("user_id", "product_id")
    category_totals = store.read("categories", category_deltas.schema).unionByName(
        category_deltas
    )
    category_totals = store.replace(
        "categories", category_totals.groupBy("category_id").agg(*merged_price_totals())
    )
    stats = category_totals.select("*", mean_price())
    store.replace(
        MART_TABLE,
        steps.attach_category_stats(steps.top_products(candidates, top), stats),
    )


def _update_users_and_get_demand_delta(
    store: TableStore, batch_totals: DataFrame, threshold: int
) -> DataFrame:
    """Update per-user event counts and return the batch's increase in ``whale_interactions`` per product."""
    activity = batch_totals.select(
        "user_id", *_PRODUCT_KEY, col("total_events").alias("events")
    )
    user_counts = _increment_counts(store, "users", activity, ["user_id"], "events")
    heavy_users = user_counts.filter(col("events") > threshold)
    newly_heavy_users = heavy_users.filter(col("earlier").between(1, threshold)).select(
        "user_id"
    )
    backfill = store.look_up("pending", newly_heavy_users, activity.schema)

    flagged = lookup_join(
        activity,
        heavy_users.select("user_id", lit(True).alias("is_heavy")),
        ["user_id"],
        "left",
    )
    store.append(
        "pending",
        flagged.filter(col("is_heavy").isNull())
        .drop("is_heavy")
        .sortWithinPartitions("user_id"),
    )
    heavy_activity = flagged.filter("is_heavy").drop("is_heavy").unionByName(backfill)
    return materialize(
        heavy_activity.groupBy(*_PRODUCT_KEY).agg(
            F.sum("events").alias("whale_interactions")
        ),
        "gained-demand",
    )


def _increment_counts(
    store: TableStore,
    table_name: str,
    deltas: DataFrame,
    key_cols: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Increment the stored ``count_col`` per key. Return the upserted rows with their previous count in ``earlier``."""
    deltas = deltas.select(*key_cols, count_col, lit(0).cast("long").alias("earlier"))
    existing = store.look_up(
        table_name, deltas.select(*key_cols), deltas.schema
    ).withColumn("earlier", col(count_col))
    sum_exprs = (F.sum(column).alias(column) for column in (count_col, "earlier"))
    return store.upsert(
        table_name,
        existing.unionByName(deltas).groupBy(*key_cols).agg(*sum_exprs),
        key_cols,
    )


def merge_into_daily_categories(store: TableStore, batch: DataFrame) -> None:
    """Recompute category statistics for every event day in the batch, however late the events arrive.

    Distinct user counts are not additive, so each batch appends its totals per day, category and user, and
    the affected days are reaggregated from those. Other partitions are neither read nor written.
    """
    batch_totals = (
        filter_timestamped(drop_incomplete(batch))
        .groupBy(event_day().alias("event_day"), "category_id", "user_id")
        .agg(*price_totals(), F.max("load_date").alias("last_load_date"))
    )
    affected_days = distinct_dates(
        store.append("daily_users", batch_totals, partition_by="event_day"), "event_day"
    )
    daily_stats = (
        store.read("daily_users", partitions=affected_days)
        .groupBy("event_day", "category_id")
        .agg(
            *merged_price_totals(),
            count_distinct("user_id").alias("users"),
            F.max("last_load_date").alias("last_load_date"),
        )
        .withColumn("avg_price", mean_price())
        .select(*StructType.fromDDL(DAILY_SCHEMA).names)
    )
    store.replace_partitions(DAILY_TABLE, daily_stats, partition_by="event_day")


def read_daily_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily category statistics from the store at ``path``."""
    return TableStore(spark, path).read(DAILY_TABLE, DAILY_SCHEMA)


def merge_into_catalog(store: TableStore, batch: DataFrame) -> None:
    """Upsert a batch's products into the catalog.

    Category and price come from a product's latest event (ties broken by highest price, then highest
    category). Brand comes from its latest event with a non-null brand (ties broken by last in code-point order).
    That event's timestamp is stored as ``brand_seen``, so late-arriving events never overwrite newer values.
    """
    event_time = col("event_time")
    product_events = filter_timestamped(drop_incomplete(batch)).select(
        "product_id",
        "category_id",
        "brand",
        "price",
        event_time.alias("first_seen"),
        event_time.alias("last_seen"),
        event_time.alias("brand_seen"),
    )
    updates = _merge_catalog_entries(product_events)
    existing = store.look_up(
        CATALOG_TABLE, product_events.select("product_id"), updates.schema
    )
    store.upsert(
        CATALOG_TABLE,
        _merge_catalog_entries(existing.unionByName(updates)),
        key=["product_id"],
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the product catalog from the store at ``path``."""
    return (
        TableStore(spark, path).read(CATALOG_TABLE, CATALOG_SCHEMA).drop("brand_seen")
    )


def _merge_catalog_entries(entries: DataFrame) -> DataFrame:
    """Merge catalog entries into one row per product."""
    return (
        entries.groupBy("product_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(struct("last_seen", "price", "category_id")).alias("latest"),
            F.max(when(col("brand").isNotNull(), struct("brand_seen", "brand"))).alias(
                "branded"
            ),
        )
        .select(
            "product_id",
            "latest.category_id",
            "branded.brand",
            "latest.price",
            "first_seen",
            "latest.last_seen",
            "branded.brand_seen",
        )
    )
