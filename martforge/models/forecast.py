"""Forecast daily event counts per category.

A single category is too noisy to estimate its own trend or weekly seasonality. Both are fitted once on
the daily totals across all categories, and that forecast is allocated top-down by each category's recent share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    lit,
    posexplode,
    when,
)

from martforge.functions.times import event_day
from martforge.functions.units import coalesce_zero
from martforge.operators.prepare import filter_before
from martforge.sources.scratch import materialize_with_metrics

FORECAST_DAYS = 14
# Half-life, in days, of the sample weights used to fit the overall trend and seasonality.
TREND_HALF_LIFE = 42
# Half-life, in days, of the event weights used to compute each category's share.
SHARE_HALF_LIFE = 14

_WEEK = 7
_MIN_RESIDUAL_SCALE = 0.001


def forecast_category_demand(
    events: DataFrame, cutoff: date, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return ``forecast_events`` for ``days`` days from ``cutoff``, for every category seen before the cutoff.

    Events from the cutoff onward are used only to populate ``actual_events`` for evaluation.
    """
    day_no = col("day_no")
    daily_counts = (
        filter_before(events, cutoff + timedelta(days=days))
        .groupBy("category_id", datediff(event_day(), lit(cutoff)).alias("day_no"))
        .agg(count("*").alias("events"))
    )
    daily_counts, metrics = materialize_with_metrics(
        daily_counts, "daily-events", last_day=F.max(when(day_no < 0, day_no))
    )
    history = daily_counts.filter(day_no < 0)
    daily_totals = history.groupBy("day_no").agg(F.sum("events"))
    total_forecast = array(
        *map(lit, forecast_daily_totals(dict(daily_totals.collect()), days))
    )

    # Measure age from the latest event so the weights cannot all underflow to zero.
    weight = F.sum(
        col("events")
        * F.pow(0.5, (lit(metrics["last_day"]) - day_no) / SHARE_HALF_LIFE)
    )
    shares = history.groupBy("category_id").agg(
        (weight / history.agg(weight).scalar()).alias("share")
    )
    return (
        shares.select("*", posexplode(total_forecast).alias("day_no", "shop_events"))
        .join(daily_counts, ["category_id", "day_no"], "left")
        .select(
            "category_id",
            date_add(lit(cutoff), day_no).alias("forecast_day"),
            coalesce_zero("events").alias("actual_events"),
            (col("share") * col("shop_events")).alias("forecast_events"),
        )
    )


def forecast_daily_totals(totals: Mapping[int, int], days: int) -> list[float]:
    """Forecast days 0 to ``days - 1`` from daily totals keyed by negative day offset.

    The model is a log-linear trend with day-of-week seasonality, fitted with exponentially decaying weights.
    Weighted medians give an initial fit, which a least squares step refines while downweighting large residuals,
    making it robust to outliers such as sales or outages. Missing days after the first observation count as 0.
    """
    if not totals:
        return [0.0] * days
    offsets = np.arange(min(totals), 0)
    log_y = np.log1p([totals.get(day, 0) for day in offsets])
    weights = 0.5 ** (-offsets / TREND_HALF_LIFE)
    # Separating trend from noise needs at least three weeks of history; seasonality needs at least one.
    use_trend = len(offsets) >= 3 * _WEEK
    period = _WEEK if len(offsets) >= _WEEK else 1

    def design_matrix(day_offsets: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                day_offsets * use_trend,
                day_offsets[:, None] % period == np.arange(period),
            ]
        )

    slope = (
        _weighted_median((log_y[_WEEK:] - log_y[:-_WEEK]) / _WEEK, weights[:-_WEEK])
        if use_trend
        else 0.0
    )
    levels = [
        _weighted_median(log_y - slope * offsets, weights * (offsets % period == day))
        for day in range(period)
    ]
    initial_coefs = np.array([slope, *levels])

    residuals = log_y - design_matrix(offsets) @ initial_coefs
    residual_scale = max(
        3 * _weighted_median(np.abs(residuals), weights), _MIN_RESIDUAL_SCALE
    )
    sqrt_w = np.sqrt(weights / (1 + (residuals / residual_scale) ** 2))
    coefs = (
        initial_coefs
        + np.linalg.lstsq(
            design_matrix(offsets) * sqrt_w[:, None], residuals * sqrt_w, rcond=None
        )[0]
    )
    return np.maximum(0.0, np.expm1(design_matrix(np.arange(days)) @ coefs)).tolist()


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order[np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]]
