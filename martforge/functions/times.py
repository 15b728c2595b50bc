"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval, trunc

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def midnight(day: date) -> Column:
    """Return the start of a day as a ``timestamp_ntz`` literal that can be used in Parquet scan filters."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return midnight(date(1970, 1, 1))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return ((timestamp - _epoch()).cast("decimal(18, 6)") * MICROS_PER_SECOND).cast(
        "long"
    )


def epoch_hours(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole hours since the Unix epoch. Monotonically non-decreasing."""
    return (timestamp - _epoch()).cast("interval hour").cast("long")


def event_hour() -> Column:
    """Truncate ``event_time`` to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    return event_day().cast("timestamp_ntz") + make_dt_interval(
        hours=hour("event_time")
    )


def event_day() -> Column:
    """Return the date of ``event_time``."""
    return col("event_time").cast("date")


def event_week() -> Column:
    """Return the Monday of the week containing ``event_time``."""
    return trunc(event_day(), "week")
