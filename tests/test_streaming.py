"""Tests for streaming jobs across micro-batches, restarts and event-time boundaries."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from martforge.plans.queries import raw_events
from martforge.sources.store import TableStore
from martforge.statements import load_sql
from martforge.streaming import carts, distinct, totals, visits, windows
from martforge.streaming.lateness import QUARANTINE_FOLDER
from martforge.streaming.replay import build_delivery_feed, replay_deliveries
from tests.builders import START, date_after_start, event, create_events_df
from tests.comparison import assert_matches_sql, collect_rows

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


def collect_batch_snapshots(
    spark, rows, build_job, read_output, output_dir
) -> list[list[tuple]]:
    """Stream the rows one delivery at a time and return a sorted snapshot of the output after each."""
    num_deliveries = len({row[-1] for row in rows})
    feed = build_delivery_feed(create_events_df(spark, rows), num_deliveries)
    job = build_job(feed.stream, str(output_dir))
    snapshots = []
    for batch_index in range(num_deliveries):
        feed.release(batch_index)
        job.drain()
        snapshots.append(sorted(collect_rows(read_output(spark, str(output_dir)))))
    return snapshots


@pytest.mark.parametrize(
    "progress", [{"batch": 7}, {"batch": 0, "query": "of a checkpoint that was lost"}]
)
def test_store_and_checkpoint_mismatch_raises(spark, tmp_path, progress):
    store = TableStore(spark, str(tmp_path))
    store.progress.update(progress)
    store.commit()
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        replay_deliveries(
            create_events_df(spark, [event()]), totals.live_user_profiles, str(tmp_path)
        )


def test_alert_is_emitted_once_in_triggering_batch(spark, tmp_path):
    rows = [event()] * 50 + [event(2)] * 50 + [event(at=DAY)] * 2 + [event(at=2 * DAY)]
    snapshots = collect_batch_snapshots(
        spark, rows, totals.heavy_user_alerts, totals.read_alerts, tmp_path
    )
    assert snapshots == [
        [],
        [(1, date_after_start(1), 52)],
        [(1, date_after_start(1), 52)],
    ]


def test_late_event_merges_visits_across_gaps_of_exactly_30_minutes(spark, tmp_path):
    past_timeout = 90 * MINUTE + timedelta(microseconds=1)
    rows = [
        event(),
        event(at=60 * MINUTE),
        event(at=past_timeout),
        event(kind="purchase", at=30 * MINUTE, late=3),
    ]
    rows += [event(2, at=2 * DAY), event(at=75 * MINUTE, late=4)]
    snapshots = collect_batch_snapshots(
        spark, rows, visits.visits, visits.read_visits, tmp_path
    )
    assert [len(snapshot) for snapshot in snapshots] == [3, 4, 3, 3]
    assert snapshots[-1][0] == (1, START, START + 60 * MINUTE, 3, 1, 2.0)


def test_out_of_order_delivery_is_processed_with_warning(spark, tmp_path, caplog):
    feed = build_delivery_feed(
        create_events_df(spark, [event(), event(at=9 * DAY)]), batches=2
    )
    job = visits.visits(feed.stream, str(tmp_path))
    for batch_index in (1, 0):
        feed.release(batch_index)
        job.drain()
    assert visits.read_visits(spark, str(tmp_path)).count() == 2
    assert (
        f"the delivery of {date_after_start(0)} came after that of {date_after_start(9)}"
        in caplog.text
    )


def test_delivery_for_closed_windows_logs_warning(spark, tmp_path, caplog):
    feed = build_delivery_feed(
        create_events_df(spark, [event(), event(at=9 * DAY), event(at=10 * DAY)]),
        batches=3,
    )
    job = windows.hourly_category_stats(feed.stream, str(tmp_path))
    for batch_index in (1, 2, 0):
        feed.release(batch_index)
        job.drain()
    assert "1 of its groups were for windows that had already closed" in caplog.text


def test_purchase_converts_carts_regardless_of_arrival_order(spark, tmp_path):
    midnight_offset = timedelta(hours=14)
    rows = [
        event(kind="cart", at=midnight_offset - 60 * MINUTE),
        event(kind="cart", at=midnight_offset - 61 * MINUTE),
        event(kind="purchase", at=midnight_offset, late=3),
        event(2, kind="purchase", at=midnight_offset),
        event(2, kind="cart", at=midnight_offset - MINUTE, late=3),
    ]
    snapshots = collect_batch_snapshots(
        spark, rows, carts.cart_conversions, carts.read_cart_conversions, tmp_path
    )
    assert [[row[-1] for row in snapshot] for snapshot in snapshots] == [
        [False, False],
        [False, False],
        [False, False, True],
        [False, True, True],
    ]


@pytest.mark.parametrize(
    ("define", "reasons"),
    [
        (distinct.distinct_events, {"incomplete": 1, "not_on_time": 2}),
        (windows.hourly_category_stats, {"not_on_time": 2}),
    ],
)
def test_rejected_rows_are_quarantined(spark, tmp_path, define, reasons):
    rows = [event(), event(late=3), event(late=4), event(late=-1), event(user=None)]
    replay_deliveries(create_events_df(spark, rows), define, str(tmp_path), batches=2)
    assert (
        Counter(
            row.reason
            for row in spark.read.parquet(str(tmp_path / QUARANTINE_FOLDER)).collect()
        )
        == reasons
    )


def test_deduplication_reads_first_batch_once(spark, tmp_path):
    rows = [event(), event(), event(2), event(at=DAY)]
    feed = build_delivery_feed(create_events_df(spark, rows), batches=1)
    feed.release(0)
    dedup_query, quarantine_query = distinct.distinct_events(
        feed.stream, str(tmp_path)
    ).start(availableNow=True)
    for query in (dedup_query, quarantine_query):
        query.awaitTermination()
    assert distinct.read_distinct_events(spark, str(tmp_path)).count() == 3
    assert sum(progress.numInputRows for progress in dedup_query.recentProgress) == len(
        rows
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_rows_with_nulls_are_deduplicated_regardless_of_arrival_order(
    spark, tmp_path, order
):
    events = [
        event(session=None),
        event(session=""),
        event(session=None, brand="a"),
        event(session=None, brand="A "),
    ]
    rows = [event(user=None, at=-DAY), *events, events[0], event(session=None, late=3)]
    feed = build_delivery_feed(create_events_df(spark, rows), batches=3)
    job = distinct.distinct_events(feed.stream, str(tmp_path))
    for batch_index in order:
        feed.release(batch_index)
        job.drain()
    assert Counter(
        collect_rows(distinct.read_distinct_events(spark, str(tmp_path)))
    ) == Counter(row[:-1] for row in events)


def test_running_query_evicts_expired_window_state(spark, small_dir, tmp_path):
    num_batches = 8
    feed = build_delivery_feed(raw_events(spark, small_dir), num_batches)
    queries = windows.hourly_category_stats(feed.stream, str(tmp_path)).start()
    try:
        for batch_index in range(num_batches):
            feed.release(batch_index)
            queries[0].processAllAvailable()
        state_metrics = [
            progress.stateOperators[0]
            for progress in queries[0].recentProgress
            if progress.numInputRows
        ]
    finally:
        for query in queries:
            query.stop()
    hourly_stats_df = windows.read_hourly_category_stats(spark, str(tmp_path))
    assert_matches_sql(
        hourly_stats_df, load_sql("streaming", "hourly_category_stats"), small_dir
    )
    assert (
        max(metrics.numRowsTotal for metrics in state_metrics)
        < hourly_stats_df.count() / 3
    )
    assert not any(metrics.numRowsDroppedByWatermark for metrics in state_metrics)
