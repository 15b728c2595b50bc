"""Streaming event ingestion with deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, lit

from martforge.functions.times import event_day
from martforge.operators.dates import distinct_dates
from martforge.sources.store import TableStore
from martforge.sources.tables import EVENT_FIELDS, EVENT_SCHEMA
from martforge.streaming.jobs import StreamJob, store_sink
from martforge.streaming.lateness import (
    ALLOWED_DAYS_LATE,
    on_time_events,
    quarantine_sink,
)

EVENTS_TABLE = "events"


def distinct_events(
    events: DataFrame, output: str, allowed_days: int = ALLOWED_DAYS_LATE
) -> StreamJob:
    """Build a job that deduplicates valid, on-time events into a table at ``output`` and quarantines the rest.

    Duplicates match on every column except ``load_date``. ``dropDuplicates`` would keep days of full events in
    state and shuffle all duplicates of an event to one task, causing skew if a client is stuck in a retry loop.
    Instead, duplicates are combined map-side, and the output table, partitioned by event day, serves as the state.
    """
    on_time_df = on_time_events(events, allowed_days).select(
        *EVENT_FIELDS, event_day().alias("event_day")
    )
    sinks = [
        store_sink(on_time_df, output, _append_deduplicated),
        quarantine_sink(events, output, allowed_days),
    ]
    return StreamJob(events.sparkSession, sinks)


def read_distinct_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated events stored so far."""
    return (
        TableStore(spark, output).read(EVENTS_TABLE, EVENT_SCHEMA).select(*EVENT_FIELDS)
    )


def _append_deduplicated(store: TableStore, batch: DataFrame) -> None:
    """Append new events, deduplicating within the batch and against its days' stored partitions in one aggregation."""
    # Collecting the days costs an extra scan. Skip it for the first batch, which holds the whole backlog.
    days = distinct_dates(batch, "event_day") if EVENTS_TABLE in store else []
    existing_df = store.read(EVENTS_TABLE, batch.schema, partitions=days)
    combined_df = batch.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    events = combined_df.groupBy(*batch.columns).agg(bool_and("is_new").alias("is_new"))
    store.append(
        EVENTS_TABLE, events.filter("is_new").drop("is_new"), partition_by="event_day"
    )
