"""Queries that replay a directory's input tables through each streaming job and return its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martforge.plans.mart import read_mart
from martforge.sources.scratch import new_folder
from martforge.sources.tables import read_table
from martforge.streaming import carts, distinct, totals, visits, windows
from martforge.streaming.jobs import StreamJob
from martforge.streaming.replay import replay_deliveries, replay_records


def stream_product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained product mart."""
    return read_mart(spark, _replay_to_scratch(spark, data_dir, totals.live_mart))


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained user profiles."""
    return totals.read_user_profiles(
        spark, _replay_to_scratch(spark, data_dir, totals.live_user_profiles)
    )


def stream_heavy_user_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per heavy user, with the delivery in which the user crossed the threshold."""
    return totals.read_alerts(
        spark, _replay_to_scratch(spark, data_dir, totals.heavy_user_alerts)
    )


def stream_hourly_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics per hour and category for on-time events."""
    return windows.read_hourly_category_stats(
        spark, _replay_to_scratch(spark, data_dir, windows.hourly_category_stats)
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per category in each one-week sliding window."""
    return windows.read_trending_products(
        spark, _replay_to_scratch(spark, data_dir, windows.trending_products)
    )


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, on-time events with duplicates removed."""
    return distinct.read_distinct_events(
        spark, _replay_to_scratch(spark, data_dir, distinct.distinct_events)
    )


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user visits, including open ones."""
    return visits.read_visits(spark, _replay_to_scratch(spark, data_dir, visits.visits))


def stream_cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart event with the purchase that converted it, if any."""
    return carts.read_cart_conversions(
        spark, _replay_to_scratch(spark, data_dir, carts.cart_conversions)
    )


def stream_app_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running stage, shuffle and job totals per application."""
    output = new_folder(spark, "stream")
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("stage_records", "job_records")
    }
    replay_records(tables, totals.live_app_totals, output)
    return totals.read_app_totals(spark, output)


def _replay_to_scratch(
    spark: SparkSession, data_dir: str, build_job: Callable[[DataFrame, str], StreamJob]
) -> str:
    output = new_folder(spark, "stream")
    replay_deliveries(read_table(spark, data_dir, "shop_events"), build_job, output)
    return output
