"""Entry points that run the models on a directory of input tables, holding out the most recent data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martforge.models import (
    forecast,
    heavy_users,
    propensity,
    recommendations,
    run_time,
    segments,
)
from martforge.operators.prepare import filter_before
from martforge.plans.queries import clean_events
from martforge.sources.tables import read_tables

# The default backtests hold out two and three weeks, both ending on 2024-04-28.
TWO_WEEK_CUTOFF = date(2024, 4, 15)
THREE_WEEK_CUTOFF = date(2024, 4, 8)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user profile to one of five k-means segments."""
    return segments.segment_users(clean_events(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TWO_WEEK_CUTOFF
) -> DataFrame:
    """Recommend five products for each user seen before the cutoff."""
    return recommendations.recommend(
        filter_before(clean_events(spark, data_dir), cutoff)
    )


def heavy_user_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = THREE_WEEK_CUTOFF
) -> DataFrame:
    """Predict each light user's probability of becoming heavy within three weeks of the cutoff."""
    return heavy_users.predict_heavy_users(clean_events(spark, data_dir), cutoff)


def cart_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = TWO_WEEK_CUTOFF
) -> DataFrame:
    """Predict the purchase probability of each session whose first cart event is at or after the cutoff."""
    return propensity.score_carts(clean_events(spark, data_dir), cutoff)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TWO_WEEK_CUTOFF
) -> DataFrame:
    """Forecast daily event counts per category for the two weeks starting at the cutoff."""
    return forecast.forecast_category_demand(clean_events(spark, data_dir), cutoff)


def run_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = TWO_WEEK_CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of each finished run started at or after the cutoff."""
    return run_time.backtest_run_times(
        *read_tables(spark, data_dir, "mart_runs", "step_spans"), cutoff
    )
