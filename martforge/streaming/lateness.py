"""Late data handling for event-time jobs that evict old state.

Lateness is measured against each event's load date rather than the watermark, so results do not depend on
micro-batch boundaries. The watermark is set so that it never drops an on-time event, provided that
deliveries arrive in ``load_date`` order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_seconds,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from martforge.functions.events import days_late, is_complete
from martforge.functions.times import SECONDS_PER_DAY
from martforge.operators.prepare import drop_incomplete
from martforge.streaming.jobs import folder_sink

ALLOWED_DAYS_LATE = 3
QUARANTINE_FOLDER = "set_aside"


def is_on_time(allowed_days: int = ALLOWED_DAYS_LATE) -> Column:
    """Return whether an event was loaded 0 to ``allowed_days`` days after its event date. Never null."""
    return coalesce(days_late().between(0, allowed_days), lit(False))


def on_time_events(
    events: DataFrame, allowed_days: int = ALLOWED_DAYS_LATE
) -> DataFrame:
    """Return the valid events that arrived within the allowed lateness."""
    return drop_incomplete(events).filter(is_on_time(allowed_days))


def group_with_watermark(
    df: DataFrame, time_column: str, group_keys: Sequence[str], delay_days: int
) -> GroupedData:
    """Group a stream by ``time_column`` (a date or timestamp) and ``group_keys``, with a watermark to evict state.

    A group expires once ``time_column`` reaches a date ``delay_days`` days after the group's own. Spark's initial
    watermark is the Unix epoch and would drop older rows immediately, so their watermark time is clamped just past it.
    """
    day_start = unix_date(col(time_column).cast("date")).cast("long") * SECONDS_PER_DAY
    watermark_time = timestamp_seconds(greatest(day_start, lit(1)))
    watermarked_df = df.withColumn("instant", watermark_time).withWatermark(
        "instant", f"{delay_days} days"
    )
    return watermarked_df.groupBy("instant", time_column, *group_keys)


def quarantine_sink(
    events: DataFrame, output: str, allowed_days: int = ALLOWED_DAYS_LATE
) -> DataStreamWriter:
    """Build a sink that writes rows rejected by :func:`on_time_events` to ``<output>/set_aside`` with a ``reason``."""
    reason = when(~is_complete(), "incomplete").when(
        ~is_on_time(allowed_days), "not_on_time"
    )
    return folder_sink(
        events.withColumn("reason", reason).filter(col("reason").isNotNull()),
        output,
        QUARANTINE_FOLDER,
    )
