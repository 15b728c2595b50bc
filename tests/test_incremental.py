"""Tests for incremental loads: table state after new, replayed and interrupted deliveries."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest

from martforge.plans.incremental import (
    CATALOG_TABLE,
    DAILY_TABLE,
    apply_deliveries,
    merge_into_catalog,
    merge_into_daily_categories,
    merge_into_mart,
)
from martforge.plans.mart import MART_TABLE
from martforge.sources.store import TableStore
from tests.builders import START, date_after_start, event, create_events_df
from tests.comparison import collect_rows

ONE_DAY = timedelta(days=1)
merge_into_small_mart = partial(merge_into_mart, threshold=2, top=1)


def read_stored_rows(spark, store_dir, table: str) -> list[tuple]:
    return sorted(collect_rows(TableStore(spark, str(store_dir)).read(table)))


def test_user_crossing_threshold_backfills_events_and_changes_top_product(
    spark, tmp_path
):
    initial_events = [
        event(1, 100),
        event(1, 100),
        event(1, 300),
        event(2, 200),
        event(2, 200),
    ]
    events_df = create_events_df(
        spark,
        [*initial_events, event(2, 200, at=ONE_DAY), event(2, 200, at=2 * ONE_DAY)],
    )
    top_products = []
    for day_offset in range(3):
        apply_deliveries(
            events_df,
            [date_after_start(day_offset)],
            str(tmp_path),
            merge_into_small_mart,
        )
        top_products.append(
            [row[1:3] for row in read_stored_rows(spark, tmp_path, MART_TABLE)]
        )
    assert top_products == [[(100, 2)], [(200, 3)], [(200, 4)]]


def test_small_delivery_into_large_store_writes_only_affected_rows(spark, tmp_path):
    initial_events = [
        event(user_id, product=user_id)
        for user_id in range(3000)
        for _ in range(2 + user_id % 2)
    ]
    events_df = create_events_df(
        spark, [*initial_events, event(4, product=7, at=ONE_DAY)]
    )
    apply_deliveries(
        events_df, [date_after_start(0)], str(tmp_path), merge_into_small_mart
    )
    previous_writes = TableStore(spark, str(tmp_path)).used_writes()
    apply_deliveries(
        events_df, [date_after_start(1)], str(tmp_path), merge_into_small_mart
    )
    written_rows = {
        write_path.partition("/")[0]: sorted(
            collect_rows(spark.read.parquet(f"{tmp_path}/{write_path}"))
        )
        for write_path in TableStore(spark, str(tmp_path)).used_writes()
        - previous_writes
    }
    assert (written_rows["users"], written_rows["pending"]) == ([(4, 3, 2)], [])
    assert written_rows["demand"] == [(10, 4, 2, 0), (10, 7, 4, 3)]


def test_top_n_can_increase_between_deliveries(spark, tmp_path):
    events_df = create_events_df(
        spark, [*[event(product=1)] * 3, event(product=2), event(2, at=ONE_DAY)]
    )
    apply_deliveries(
        events_df, [date_after_start(0)], str(tmp_path), merge_into_small_mart
    )
    apply_deliveries(
        events_df,
        [date_after_start(1)],
        str(tmp_path),
        partial(merge_into_small_mart, top=2),
    )
    assert [row[1:4] for row in read_stored_rows(spark, tmp_path, MART_TABLE)] == [
        (1, 3, 1),
        (2, 1, 2),
    ]


def test_changing_threshold_between_deliveries_raises(spark, tmp_path):
    events_df = create_events_df(spark, [event(), event(at=ONE_DAY)])
    apply_deliveries(
        events_df, [date_after_start(0)], str(tmp_path), merge_into_small_mart
    )
    with pytest.raises(ValueError, match="threshold of 2"):
        apply_deliveries(
            events_df, [date_after_start(1)], str(tmp_path), merge_into_mart
        )


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (merge_into_small_mart, MART_TABLE),
        (merge_into_daily_categories, DAILY_TABLE),
        (merge_into_catalog, CATALOG_TABLE),
    ],
)
def test_apply_deliveries_is_atomic_and_idempotent(spark, tmp_path, merge, table):
    events_df = create_events_df(
        spark, [*[event()] * 3, event(price=5.0, at=ONE_DAY), event(2, 200, late=1)]
    )
    apply_deliveries(
        events_df,
        [date_after_start(0), date_after_start(1)],
        str(tmp_path / "at-once"),
        merge,
    )
    output_dir = str(tmp_path / "in-steps")
    apply_deliveries(events_df, [date_after_start(0)], output_dir, merge)
    initial_rows = read_stored_rows(spark, output_dir, table)

    def merge_then_fail(store, batch):
        merge(store, batch)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        apply_deliveries(events_df, [date_after_start(1)], output_dir, merge_then_fail)
    assert read_stored_rows(spark, output_dir, table) == initial_rows
    assert apply_deliveries(
        events_df, [date_after_start(0), date_after_start(1)], output_dir, merge
    ) == [date_after_start(1)]
    assert apply_deliveries(events_df, [date_after_start(1)], output_dir, merge) == []
    assert (
        read_stored_rows(spark, output_dir, table)
        == read_stored_rows(spark, tmp_path / "at-once", table)
        != initial_rows
    )


def test_late_event_rewrites_only_its_date_partition(spark, tmp_path):
    events_df = create_events_df(
        spark, [event(), event(at=ONE_DAY), event(price=4.0, late=9)]
    )

    def list_partition_files(day_offset: int) -> list[str]:
        return (
            TableStore(spark, str(tmp_path))
            .read(DAILY_TABLE, partitions=[date_after_start(day_offset)])
            .inputFiles()
        )

    apply_deliveries(
        events_df,
        [date_after_start(0), date_after_start(1)],
        str(tmp_path),
        merge_into_daily_categories,
    )
    files_before = list_partition_files(0), list_partition_files(1)
    apply_deliveries(
        events_df, [date_after_start(9)], str(tmp_path), merge_into_daily_categories
    )
    assert (
        list_partition_files(0) == files_before[0],
        list_partition_files(1) == files_before[1],
    ) == (False, True)
    assert read_stored_rows(spark, tmp_path, DAILY_TABLE)[0] == (
        date_after_start(0),
        10,
        2,
        1,
        3.0,
        4.0,
        2.0,
        date_after_start(9),
    )


def test_late_event_updates_catalog_without_overwriting_newer_values(spark, tmp_path):
    on_time_events = [event(brand="old"), event(category=11, price=3.0, at=2 * ONE_DAY)]
    events_df = create_events_df(
        spark,
        [
            *on_time_events,
            event(category=12, price=9.0, brand="newer", at=ONE_DAY, late=4),
        ],
    )
    for load_dates in (
        [date_after_start(0), date_after_start(2)],
        [date_after_start(5)],
    ):
        apply_deliveries(events_df, load_dates, str(tmp_path), merge_into_catalog)
    (product,) = read_stored_rows(spark, tmp_path, CATALOG_TABLE)
    assert product == (
        100,
        11,
        "newer",
        3.0,
        START,
        START + 2 * ONE_DAY,
        START + ONE_DAY,
    )
