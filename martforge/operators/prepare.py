"""Event cleaning and replication applied before aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from martforge.functions.events import is_number
from martforge.functions.times import midnight

# Columns required to build the mart. An event with a missing value in any of them is incomplete.
MART_INPUT_COLUMNS = ("user_id", "product_id", "category_id", "price")


def drop_incomplete(
    events: DataFrame, required_cols: Sequence[str] = MART_INPUT_COLUMNS
) -> DataFrame:
    """Drop rows with null or NaN in a required column.

    Duplicates and zero or negative prices are kept. Unlike ``dropna``, the null checks are pushed down to the scan.
    """
    float_cols = {
        name for name, data_type in events.dtypes if data_type in ("float", "double")
    }
    predicates = (
        is_number(col(name)) if name in float_cols else col(name).isNotNull()
        for name in required_cols
    )
    return events.filter(reduce(and_, predicates, lit(True)))


def filter_timestamped(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``event_time``."""
    return events.filter(col("event_time").isNotNull())


def filter_before(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Return events that occurred before the start of ``cutoff_date``."""
    return events.filter(col("event_time") < midnight(cutoff_date))


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``event_time`` and ``user_session``."""
    return filter_timestamped(events).filter(col("user_session").isNotNull())


def replicate(events: DataFrame, num_copies: int = 1) -> DataFrame:
    """Replicate every row for load testing, leaving IDs unchanged. A no-op if ``num_copies`` is 1 or less.

    The source is scanned once, whereas a union would scan it once per copy.
    """
    if num_copies <= 1:
        return events
    return events.withColumn("_copy", explode(sequence(lit(1), lit(num_copies)))).drop(
        "_copy"
    )
