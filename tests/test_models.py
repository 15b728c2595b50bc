"""Tests for the models against held-out data and simple baselines, and on empty or degenerate input."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from martforge.models import queries
from martforge.models.forecast import forecast_category_demand, forecast_daily_totals
from martforge.models.heavy_users import predict_heavy_users
from martforge.models.propensity import score_carts
from martforge.models.queries import THREE_WEEK_CUTOFF, TWO_WEEK_CUTOFF
from martforge.models.regression import fit_logistic_regression
from martforge.models.run_time import fit_run_time_model
from martforge.models.segments import segment_users
from martforge.operators.prepare import filter_before
from martforge.plans.queries import clean_events
from martforge.sources.tables import create_small_table
from tests.builders import START, event, create_events_df
from tests.comparison import fetch_rows, collect_rows

FINISHED_RUN_SCHEMA = "nodes int, optimized boolean, multiply int, run_ms bigint"


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_training_products_by_user(data_dir: str) -> dict[int, set[int]]:
    sql = f"SELECT user_id, list(product_id) FROM clean_events WHERE event_time < '{TWO_WEEK_CUTOFF}' GROUP BY ALL"
    return {user: set(products) for user, products in fetch_rows(data_dir, sql)}


@pytest.mark.parametrize(
    "query",
    [
        queries.user_segments,
        queries.product_recommendations,
        queries.heavy_user_prediction,
        queries.cart_purchase_propensity,
        queries.category_demand_forecast,
        queries.run_time_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "large_dir", "awkward_dir"])
def test_segments_are_compact_and_converged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users = queries.user_segments(spark, data_dir).toPandas()
    expected_sql = """
        SELECT user_id, count(*), count(DISTINCT category_id) FROM clean_events WHERE isfinite(price) GROUP BY user_id
    """
    assert sorted(users.iloc[:, :3].itertuples(index=False)) == sorted(
        fetch_rows(data_dir, expected_sql)
    )

    points = np.log(
        np.column_stack(
            [
                users.user_events,
                users.unique_categories,
                1 + users.avg_check.clip(lower=0),
            ]
        )
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert squared_distances[users.index, users.segment].sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("rows", [2, 2000])
def test_logistic_regression_handles_separable_labels_and_redundant_features(
    spark, rows
):
    train_df, feature = spark.range(rows), col("id")
    probability = fit_logistic_regression(
        train_df, [feature, 2 * feature, lit(1)], feature >= rows // 2
    )
    probabilities = [row[0] for row in train_df.select(probability).collect()]
    assert probabilities == sorted(probabilities)
    assert 0 <= probabilities[0] < 0.5 < probabilities[-1] <= 1


def test_identical_users_share_one_segment(spark):
    events = create_events_df(spark, [event(user, price=0.1) for user in range(7)])
    assert {user.segment for user in segment_users(events).collect()} == {0}


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_recommendations_outperform_popularity_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    seen = get_training_products_by_user(data_dir)
    holdout_sql = f"SELECT user_id, product_id FROM clean_events WHERE event_time >= '{TWO_WEEK_CUTOFF}'"
    holdout = set(fetch_rows(data_dir, holdout_sql))
    user_counts = Counter(product for products in seen.values() for product in products)
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        (user, product)
        for user, products in seen.items()
        for product in [
            p for p in popular_products[: len(products) + 5] if p not in products
        ][:5]
    }
    recommended = set(
        collect_rows(
            queries.product_recommendations(spark, data_dir).select(
                "user_id", "product_id"
            )
        )
    )
    assert len(recommended) == len(baseline)
    assert len({user for user, _ in recommended & holdout}) > len(
        {user for user, _ in baseline & holdout}
    )


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_match_brute_force_top_k(spark, awkward_dir):
    sql = f"SELECT DISTINCT user_id, category_id, product_id FROM clean_events WHERE event_time < '{TWO_WEEK_CUTOFF}'"
    interactions = fetch_rows(awkward_dir, sql)
    popularity_by_group = defaultdict(Counter)
    pair_counts = Counter((product, category) for _, category, product in interactions)
    for _, _, product in interactions:
        _, primary_category = max(
            (count, category)
            for (p, category), count in pair_counts.items()
            if p == product
        )
        popularity_by_group[primary_category][product] += 1
        popularity_by_group["shop"][product] += 1
    recommended = defaultdict(list)
    for user, rank, product, score in sorted(
        collect_rows(queries.product_recommendations(spark, awkward_dir))
    ):
        recommended[user].append((rank, product, score))

    for user, seen in get_training_products_by_user(awkward_dir).items():
        scores = Counter()
        for group, counts in popularity_by_group.items():
            affinity = (
                1
                if group == "shop"
                else sum(
                    u == user and product in counts for u, _, product in interactions
                )
            )
            scores.update(
                {
                    p: affinity * count / counts.total()
                    for p, count in counts.items()
                    if p not in seen
                }
            )
        expected = [
            (rank, pytest.approx(score))
            for rank, (_, score) in enumerate(scores.most_common(5), start=1)
        ]
        assert [(rank, score) for rank, _, score in recommended[user]] == expected
        assert [
            (rank, scores[product]) for rank, product, _ in recommended[user]
        ] == expected


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir", "awkward_dir"])
def test_heavy_user_prediction(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users = queries.heavy_user_prediction(spark, data_dir).toPandas()
    expected_sql = f"""
        SELECT user_id, count(*) FILTER (event_time < '{THREE_WEEK_CUTOFF}') AS so_far, count(*) > 50
        FROM clean_events WHERE event_time < DATE '{THREE_WEEK_CUTOFF}' + 21
        GROUP BY user_id HAVING so_far BETWEEN 1 AND 50
    """
    assert sorted(users.iloc[:, :3].itertuples(index=False)) == sorted(
        fetch_rows(data_dir, expected_sql)
    )
    assert users.probability.between(0, 1).all()
    if folder != "awkward_dir":
        assert area_under_curve(users.became_heavy, users.probability) >= 0.9


def test_heavy_user_prediction_does_not_leak_future_data(spark, medium_dir):
    events = clean_events(spark, medium_dir)
    with_future, past_only = (
        dict(
            predict_heavy_users(df, THREE_WEEK_CUTOFF)
            .select("user_id", "probability")
            .collect()
        )
        for df in (events, filter_before(events, THREE_WEEK_CUTOFF))
    )
    assert with_future == pytest.approx(past_only, abs=1e-9)


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir", "awkward_dir"])
def test_cart_propensity(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sessions = queries.cart_purchase_propensity(spark, data_dir).toPandas()
    expected_sql = f"""
        SELECT user_id, user_session, min(event_time) FILTER (event_type = 'cart') AS cart_time,
               coalesce(max(event_time) FILTER (event_type = 'purchase') > cart_time, false)
        FROM clean_events WHERE user_session IS NOT NULL
        GROUP BY user_id, user_session HAVING cart_time >= '{TWO_WEEK_CUTOFF}'
    """
    assert sorted(sessions.iloc[:, :4].itertuples(index=False)) == sorted(
        fetch_rows(data_dir, expected_sql)
    )
    assert sessions.probability.between(0, 1).all()
    if folder != "awkward_dir":
        assert area_under_curve(sessions.purchased, sessions.probability) >= 0.6
        assert sessions.probability.mean() == pytest.approx(
            sessions.purchased.mean(), abs=0.05
        )


def test_cart_score_does_not_leak_post_cart_events(spark, medium_dir):
    events = clean_events(spark, medium_dir)
    with_future, past_only = (
        {
            (row.user_id, row.user_session): row.probability
            for row in score_carts(df, TWO_WEEK_CUTOFF).collect()
        }
        for df in (events, filter_before(events, TWO_WEEK_CUTOFF + timedelta(days=4)))
    )
    assert past_only
    assert {session: with_future[session] for session in past_only} == pytest.approx(
        past_only, abs=1e-9
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir", "awkward_dir"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily = fetch_rows(
        data_dir,
        "SELECT category_id, event_time::DATE, count(*) FROM clean_events GROUP BY ALL",
    )
    counts = Counter(
        {
            (category, (day - TWO_WEEK_CUTOFF).days): count
            for category, day, count in daily
            if day
        }
    )
    result = [
        (category, (day - TWO_WEEK_CUTOFF).days, actual, forecast)
        for category, day, actual, forecast in collect_rows(
            queries.category_demand_forecast(spark, data_dir)
        )
    ]
    train_categories = sorted({category for category, day in counts if day < 0})
    assert sorted(row[:3] for row in result) == [
        (c, day, counts[c, day]) for c in train_categories for day in range(14)
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in result)
    if folder != "awkward_dir":
        error = sum(abs(actual - forecast) for _, _, actual, forecast in result)
        assert error < 0.9 * sum(
            abs(actual - counts[category, day % 7 - 7])
            for category, day, actual, _ in result
        )


def test_forecast_does_not_leak_future_data(spark, small_dir):
    events = clean_events(spark, small_dir)
    with_future, past_only = (
        {
            row[:2]: row[3]
            for row in collect_rows(forecast_category_demand(df, TWO_WEEK_CUTOFF))
        }
        for df in (events, filter_before(events, TWO_WEEK_CUTOFF))
    )
    assert with_future == pytest.approx(past_only)


def test_first_week_of_long_history_affects_forecast_and_heavy_user_prediction(spark):
    totals = {day: 20 + day % 3 for day in range(-150, 0)}
    assert forecast_daily_totals(totals | {-149: 30}, 14) != forecast_daily_totals(
        totals, 14
    )

    visits = [
        event(user, at=timedelta(days=day))
        for user in range(1, 13)
        for day in range(0, 150, user)
    ]
    # Shifting a user's first event within the first week leaves all counts unchanged.
    shifted = [
        event(12, at=timedelta(days=5)) if visit == event(12) else visit
        for visit in visits
    ]
    histories = (create_events_df(spark, rows) for rows in (visits, shifted))
    cutoff = START.date() + timedelta(days=150)
    predictions = [
        sorted(collect_rows(predict_heavy_users(events, cutoff, threshold=20)))
        for events in histories
    ]
    assert predictions[0][-1][:3] == predictions[1][-1][:3]
    assert predictions[0][-1][3] != pytest.approx(predictions[1][-1][3], rel=1e-6)


def test_forecast_captures_trend_and_seasonality_but_ignores_spikes():
    def expected_total(day: int) -> float:
        return 100_000 * 1.01**day * (0.5 if day % 7 == 5 else 1)

    totals = {
        day: round(expected_total(day)) * (3 if day in (-3, -2) else 1)
        for day in range(-35, 0)
    }
    assert forecast_daily_totals(totals, 14) == pytest.approx(
        [expected_total(day) for day in range(14)], rel=0.001
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_run_time_model_outperforms_mean_baseline(spark, request, folder):
    runs = queries.run_time_model(spark, request.getfixturevalue(folder)).toPandas()
    error = (runs.actual_seconds - runs.predicted_seconds).abs().median()
    assert (
        error <= (runs.actual_seconds - runs.actual_seconds.mean()).abs().median() / 4
    )


def test_run_time_model_extrapolates_to_unseen_config(spark):
    def compute_run_ms(nodes: int, optimized: bool, copies: int) -> int:
        return 20_000 + (18_000 if optimized else 24_000) * copies // nodes

    configs = [
        (nodes, optimized, copies)
        for nodes in (1, 3, 6)
        for optimized in (False, True)
        for copies in (1, 3)
    ]
    outlier_run = (1, False, 1, 10**7)
    normal_runs = [(*config, compute_run_ms(*config)) for config in configs * 3]
    train_df = create_small_table(
        spark, [*normal_runs, outlier_run], FINISHED_RUN_SCHEMA
    )
    test_df = create_small_table(spark, [(12, True, 10, None)], FINISHED_RUN_SCHEMA)
    assert test_df.select(fit_run_time_model(train_df)).first()[0] == pytest.approx(
        35, rel=0.01
    )


@pytest.mark.parametrize("run_ms", [0, 30_000])
def test_run_time_model_fit_on_single_run_predicts_its_duration(spark, run_ms):
    train_df = create_small_table(spark, [(3, True, 1, run_ms)], FINISHED_RUN_SCHEMA)
    test_df = create_small_table(spark, [(0, False, -2, None)], FINISHED_RUN_SCHEMA)
    assert test_df.select(fit_run_time_model(train_df)).first()[0] == pytest.approx(
        run_ms / 1000
    )
