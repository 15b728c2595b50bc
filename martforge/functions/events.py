"""Predicates and aggregate expressions for shop events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, isnan

VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"


def is_event_type(*event_types: str) -> Column:
    """Check whether the event has one of the given types. Matching is case- and whitespace-sensitive."""
    return col("event_type").isin(*event_types)


def is_number(value: Column) -> Column:
    """Check that a floating-point value is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_complete() -> Column:
    """Check that the event has a user, product, category and price. Never returns null."""
    return (
        col("user_id").isNotNull()
        & col("product_id").isNotNull()
        & col("category_id").isNotNull()
        & is_number(col("price"))
    )


def days_late() -> Column:
    """Return the days from the event date to ``load_date``, or null if ``event_time`` is null."""
    return datediff("load_date", col("event_time").cast("date"))


def price_statistics() -> list[Column]:
    """Return aggregate expressions for the average, maximum and minimum price."""
    return [
        avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    ]


def price_totals() -> list[Column]:
    """Return partial price aggregates that can be combined with :func:`merged_price_totals`."""
    return [
        count("*").alias("total_events"),
        F.sum("price").alias("price_sum"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    ]


def merged_price_totals() -> list[Column]:
    """Return aggregate expressions that merge :func:`price_totals` rows into one row with the same columns."""
    return [
        F.sum("total_events").alias("total_events"),
        F.sum("price_sum").alias("price_sum"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
    ]


def mean_price() -> Column:
    """Compute the average price from a :func:`price_totals` row."""
    return (col("price_sum") / col("total_events")).alias("avg_price")
