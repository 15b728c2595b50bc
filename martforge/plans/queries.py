"""Queries for the mart, its intermediate steps and its maintenance jobs over a folder of input tables.

Jobs that persist data write to a new scratch folder and return the result read back from it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from martforge.operators import by_user, prepare
from martforge.operators import mart as steps
from martforge.operators.dates import split_load_dates
from martforge.plans import experiments, extracts, incremental, ingest, mart
from martforge.sources import csv_exports
from martforge.sources.scratch import materialize, new_folder
from martforge.sources.tables import read_for_parsing, read_table
from martforge.telemetry import spans
from martforge.telemetry.recorder import RunRecorder, RunSetting

STRESS_COPIES = 3
BACKFILL_BATCHES = 3


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event history."""
    return read_table(spark, data_dir, "shop_events")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that have a user, a product, a category and a price."""
    return prepare.drop_incomplete(raw_events(spark, data_dir))


def product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart: each category's top five products among heavy users, with its price statistics."""
    return mart.publish_mart(raw_events(spark, data_dir), new_folder(spark, "mart"))


def product_mart_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart in optimized mode, which reads the source once and caches it."""
    return mart.publish_mart(
        raw_events(spark, data_dir), new_folder(spark, "mart"), optimized=True
    )


def product_mart_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart from three copies of the events, as a stress test."""
    return mart.publish_mart(
        raw_events(spark, data_dir), new_folder(spark, "mart"), multiply=STRESS_COPIES
    )


def product_mart_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart from the archived CSV exports and print a preview."""
    return mart.mart_from_csv(
        spark, _restore_exports_to_scratch(spark, data_dir), new_folder(spark, "mart")
    )


def mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the top products to their category statistics, without sorting or publishing the result."""
    return mart.build_mart(clean_events(spark, data_dir))


def mart_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart sorted for display, without publishing it."""
    return steps.sort_mart(mart_rows(spark, data_dir))


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the mart: the top products in the categories with the most events."""
    return steps.preview(mart_rows(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price baseline and event count for each category."""
    return steps.category_stats(clean_events(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's event count, distinct category count and mean price, and flag heavy users."""
    return steps.user_profiles(clean_events(spark, data_dir)).withColumn(
        "is_heavy", steps.is_heavy()
    )


def user_category_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct categories per user."""
    return steps.user_category_breadth(clean_events(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of heavy users."""
    return steps.heavy_users(steps.user_profiles(clean_events(spark, data_dir)))


def heavy_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of heavy users."""
    return steps.heavy_user_keys(steps.user_activity(clean_events(spark, data_dir)))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean events for heavy users."""
    return steps.heavy_activity(clean_events(spark, data_dir))


def product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heavy-user events per category and product."""
    return steps.product_demand(cohort_activity(spark, data_dir))


def product_demand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products within each category by heavy-user demand."""
    return steps.rank_in_category(product_demand(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five products among heavy users, including ties."""
    return steps.top_products(product_demand(spark, data_dir))


def step_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the clean events and each intermediate step of the mart."""
    events = clean_events(spark, data_dir)
    demand = product_demand(spark, data_dir)
    return experiments.count_rows(
        {
            spans.LOAD_DATA: events,
            spans.CATEGORY_BASELINE: steps.category_stats(events),
            spans.USER_PROFILING: steps.user_profiles(events),
            spans.WHALE_PRODUCTS: demand,
            spans.WINDOW_RANKING: steps.top_products(demand),
        }
    )


def replicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three copies of the mart input."""
    return prepare.replicate(
        mart.prepare_mart_input(raw_events(spark, data_dir)), STRESS_COPIES
    )


def events_partitioned_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the mart input by user, spreading hot keys across partitions to limit skew."""
    return by_user.partition_by_user(
        mart.prepare_mart_input(raw_events(spark, data_dir))
    ).rows


def cached_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the events that optimized mode caches, then release the cache."""
    with by_user.kept_by_user(
        mart.prepare_mart_input(raw_events(spark, data_dir))
    ) as cached:
        return materialize(cached.rows, "kept-events")


def events_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events bucketed by user and return the event count per user and bucket."""
    num_buckets = by_user.slice_count(spark)
    stored = extracts.store_by_user(
        clean_events(spark, data_dir), new_folder(spark, "by-user"), num_buckets
    )
    event_counts = stored.groupBy("user_id", "slice_no").agg(
        count("*").alias("user_events")
    )
    return event_counts.select(
        "user_id", "user_events", "slice_no", lit(num_buckets).alias("slice_count")
    )


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history of a 10% user sample and return each user's activity and heavy-user flag."""
    stored = extracts.store_user_sample(
        clean_events(spark, data_dir), new_folder(spark, "sample")
    )
    return steps.user_activity(stored).withColumn("is_heavy", steps.is_heavy())


def export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed events from the archived CSV exports, including incomplete events."""
    return csv_exports.read_exports(spark, _restore_exports_to_scratch(spark, data_dir))


def prepared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mart input from the archived CSV exports, clean it and return three copies."""
    events = csv_exports.read_exports(
        spark,
        _restore_exports_to_scratch(spark, data_dir),
        columns=prepare.MART_INPUT_COLUMNS,
    )
    return prepare.replicate(prepare.drop_incomplete(events), STRESS_COPIES)


def land_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV exports as typed Parquet files of bounded size."""
    return ingest.land_exports(
        spark, _restore_exports_to_scratch(spark, data_dir), new_folder(spark, "landed")
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export lines that the mart would drop and return them with their rejection reasons."""
    return ingest.quarantine(
        read_for_parsing(spark, data_dir, "event_csv_lines"),
        new_folder(spark, "quarantine"),
    )


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from all archived CSV exports using each file's header, regardless of column order."""
    return ingest.read_by_header(spark, _restore_exports_to_scratch(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each export."""
    return ingest.infer_column_types(
        read_for_parsing(spark, data_dir, "event_csv_lines")
    )


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all batches into the stored mart and return it."""
    return mart.read_mart(
        spark, _backfill(spark, data_dir, incremental.merge_into_mart)
    )


def daily_category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category statistics per event date after merging all batches, including late-arriving rows."""
    output = _backfill(spark, data_dir, incremental.merge_into_daily_categories)
    return incremental.read_daily_categories(spark, output)


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current category, brand and price after upserting all batches."""
    return incremental.read_catalog(
        spark, _backfill(spark, data_dir, incremental.merge_into_catalog)
    )


def measured_mart_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the duration and result size of each step in a baseline run and an optimized run."""
    output = new_folder(spark, "mart")
    history_dir = new_folder(spark, "history")
    load = partial(raw_events, spark, data_dir)
    baseline_run, optimized_run = (
        experiments.run_measured(
            spark, load, RunSetting(optimized=mode), output, history_dir
        )
        for mode in (False, True)
    )
    return (
        baseline_run.steps()
        .unionByName(optimized_run.steps())
        .orderBy("experiment", "step")
    )


def live_run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart and summarize its completed stages and successful jobs, with their tasks and shuffle volume."""
    recorder = RunRecorder(spark, RunSetting())
    with recorder.recording():
        product_mart(spark, data_dir)
    return recorder.overview()


def _restore_exports_to_scratch(spark: SparkSession, data_dir: str) -> str:
    folder = new_folder(spark, "exports")
    csv_exports.restore_exports(read_table(spark, data_dir, "event_csv_lines"), folder)
    return folder


def _backfill(spark: SparkSession, data_dir: str, merge_fn: incremental.MergeFn) -> str:
    events = raw_events(spark, data_dir)
    output = new_folder(spark, "backfill")
    for load_dates in split_load_dates(events, BACKFILL_BATCHES):
        incremental.apply_deliveries(events, load_dates, output, merge_fn)
    return output
