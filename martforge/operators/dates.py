"""Collect a table's distinct dates to the driver. The result is bounded by the date range, not the table size."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct dates in ``column``, which must not contain nulls."""
    return sorted(row[column] for row in df.select(column).distinct().collect())


def split_load_dates(events: DataFrame, num_batches: int) -> list[list[date]]:
    """Split the sorted ``load_date`` values into at most ``num_batches`` contiguous batches of similar size."""
    load_dates = distinct_dates(events, "load_date")
    boundaries = sorted(
        {len(load_dates) * i // num_batches for i in range(num_batches + 1)}
    )
    return [load_dates[start:end] for start, end in pairwise(boundaries)]
