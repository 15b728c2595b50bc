"""Helpers for building test events."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martforge.sources.tables import SCHEMAS, create_small_table

START = datetime(2024, 3, 4, 10, 0)


def date_after_start(days: int) -> date:
    """Return the date ``days`` days after ``START``."""
    return START.date() + timedelta(days=days)


def event(
    user: int | None = 1,
    product: int | None = 100,
    category: int | None = 10,
    price: float | None = 2.0,
    *,
    kind: str = "view",
    at: timedelta = timedelta(),
    late: int = 0,
    session: str | None = "s",
    brand: str | None = None,
) -> tuple:
    """Build a ``shop_events`` row with event time ``START + at``, delivered ``late`` days later."""
    event_time = START + at
    return (
        event_time,
        kind,
        product,
        category,
        None,
        brand,
        price,
        user,
        session,
        event_time.date() + timedelta(days=late),
    )


def create_events_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the ``shop_events`` schema."""
    return create_small_table(spark, rows, SCHEMAS["shop_events"])
