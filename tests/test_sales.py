"""Tests for orders, customer spend and the mart backtest using handcrafted events."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from martforge.analytics.customers import compute_rfm_scores
from martforge.analytics.sales import backtest_mart, compute_daily_sales
from tests.builders import date_after_start, event, create_events_df
from tests.comparison import collect_rows

purchase = partial(event, kind="purchase")
NEXT_DAY = timedelta(days=1)


def test_purchases_with_same_timestamp_and_session_count_as_one_order(spark):
    first_day_events = [
        purchase(session=None),
        purchase(price=4.0, session=None),
        purchase(price=-3.0),
        event(2),
    ]
    events = create_events_df(
        spark, [*first_day_events, purchase(at=NEXT_DAY), purchase(2, at=NEXT_DAY)]
    )
    assert sorted(collect_rows(compute_daily_sales(events, threshold=3))) == [
        (date_after_start(0), True, 3, 2, 1, 1, 3.0, 1.5),
        (date_after_start(1), False, 1, 1, 1, 1, 2.0, 2.0),
        (date_after_start(1), True, 1, 1, 1, 0, 2.0, 2.0),
    ]


def test_backtest_rankings_do_not_leak_future_data(spark):
    history = [*[event(1, 100)] * 3, *(event(user, 200) for user in range(2, 6))]
    holdout = [
        purchase(9, 100, at=NEXT_DAY),
        *[purchase(2, 200, at=NEXT_DAY)] * 3,
        purchase(9, 1, 11, at=NEXT_DAY),
    ]
    result = backtest_mart(
        create_events_df(spark, history + holdout),
        date_after_start(1),
        threshold=2,
        top=1,
    )
    assert sorted(collect_rows(result)) == [
        (10, 1, 1, 4, 1, 3, 0.25),
        (11, 0, 0, 1, 0, 0, 0.0),
    ]


def test_spend_overflow_is_clamped_without_affecting_other_buyers(spark):
    events = create_events_df(
        spark,
        [purchase(1, price=1e17), purchase(2, price=-1e300), purchase(3, price=0.125)],
    )
    assert sorted(
        collect_rows(compute_rfm_scores(events).select("spend_cents", "m_score"))
    ) == [
        (1 - 2**63, 1),
        (13, 2),
        (2**63 - 1, 4),
    ]
