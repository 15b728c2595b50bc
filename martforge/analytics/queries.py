"""Query entry points that run the e-commerce analytics on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martforge.analytics import (
    affinity,
    assortment,
    customers,
    demand,
    journeys,
    networks,
    quality,
    sales,
    sketches,
)
from martforge.plans.queries import clean_events, raw_events
from martforge.sources.scratch import new_folder
from martforge.sources.store import publish

BACKTEST_CUTOFF = date(2024, 4, 15)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, late and duplicate rows per delivery."""
    return quality.audit_deliveries(raw_events(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers that remain after cleaning."""
    return quality.find_price_outliers(clean_events(spark, data_dir))


def crawler_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each heavy user's peak events per minute and flag suspected crawlers."""
    return quality.flag_suspected_crawlers(clean_events(spark, data_dir))


def weekly_top_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products enter, stay in or leave each category's top five, week over week."""
    return demand.compute_weekly_top_changes(clean_events(spark, data_dir))


def heavy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the cohort and the mart change with the heavy-user threshold."""
    return demand.sweep_thresholds(clean_events(spark, data_dir))


def heavy_user_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's lift among heavy users relative to all users."""
    return demand.compute_heavy_user_lift(clean_events(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category's top five brands among heavy users."""
    return demand.rank_top_brands(clean_events(spark, data_dir))


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up category statistics to every level of the category tree."""
    return assortment.roll_up_categories(clean_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history with validity periods."""
    return assortment.build_price_history(clean_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view, cart and purchase funnel per category, split by heavy and non-heavy users."""
    return journeys.build_conversion_funnel(clean_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that ended with products left in the cart."""
    return journeys.find_abandoned_carts(clean_events(spark, data_dir))


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to the buyer's latest view of the product as of the purchase time."""
    return journeys.match_last_views(clean_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return customers.compute_weekly_retention(clean_events(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(clean_events(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders, buyers, revenue and average order value, split by heavy and non-heavy users."""
    return sales.compute_daily_sales(clean_events(spark, data_dir))


def mart_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the heavy users' top products on later purchases against an overall popularity baseline."""
    return sales.backtest_mart(clean_events(spark, data_dir), BACKTEST_CUTOFF)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought together."""
    return affinity.find_basket_pairs(clean_events(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products that are frequently bought together."""
    return affinity.find_frequent_itemsets(clean_events(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products with similar audiences."""
    return affinity.find_similar_products(clean_events(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a group of accounts linked by shared sessions."""
    return networks.group_linked_accounts(clean_events(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each viewed product's PageRank over view-to-view transitions."""
    return networks.compute_product_pagerank(clean_events(spark, data_dir))


def loyal_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the buyers and products in the k-core of the purchase graph."""
    return networks.find_purchase_k_core(clean_events(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, products and sessions per category."""
    return sketches.estimate_category_reach(clean_events(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users from persisted daily sketches."""
    daily_sketches = sketches.build_daily_user_sketches(clean_events(spark, data_dir))
    return sketches.estimate_rolling_active_users(
        publish(daily_sketches, new_folder(spark, "active-users"), "daily_sketches")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and the 95th percentile per category."""
    return sketches.estimate_price_quantiles(clean_events(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: the users, products and categories that account for a large share of events."""
    return sketches.find_hot_keys(clean_events(spark, data_dir))
