"""Predict which light users will become heavy users."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, log, when

from martforge.functions.times import event_day
from martforge.functions.units import total
from martforge.models.regression import fit_logistic_regression
from martforge.operators.mart import HEAVY_THRESHOLD
from martforge.operators.prepare import filter_before
from martforge.sources.scratch import materialize_with_metrics

HORIZON = timedelta(weeks=3)
# Half-life, in days, of the weights used to compute a user's activity rate.
ACTIVITY_RATE_HALF_LIFE = 56


def predict_heavy_users(
    events: DataFrame,
    cutoff: date,
    horizon: timedelta = HORIZON,
    threshold: int = HEAVY_THRESHOLD,
) -> DataFrame:
    """Return the ``probability`` that each light user known at ``cutoff`` becomes heavy within the horizon.

    The model is trained on a snapshot taken one horizon earlier, so all training labels are known by the
    cutoff. Events from the cutoff onward are used only to populate ``became_heavy`` for evaluation.
    """
    user_days = (
        filter_before(events, cutoff + horizon)
        .groupBy("user_id", event_day().alias("day"))
        .count()
    )
    user_days, metrics = materialize_with_metrics(
        user_days, "user-days", first_day=F.min("day")
    )
    first_day = metrics["first_day"] or cutoff

    examples = _build_light_user_examples(
        user_days, first_day, cutoff - horizon, cutoff, threshold
    )
    probability = fit_logistic_regression(
        examples, _build_features(threshold), col("became_heavy")
    )
    return _build_light_user_examples(
        user_days, first_day, cutoff, cutoff + horizon, threshold
    ).select(
        "user_id", "events_so_far", "became_heavy", probability.alias("probability")
    )


def _build_light_user_examples(
    user_days: DataFrame, first_day: date, as_of: date, label_date: date, threshold: int
) -> DataFrame:
    """Return each light user's features at ``as_of``, labeled by whether they were heavy by ``label_date``."""
    age = datediff(lit(as_of), "day")
    event_count = col("count")
    decay = 0.5 ** (1 / ACTIVITY_RATE_HALF_LIFE)
    normalizer = 1 - decay ** max((as_of - first_day).days, 1)
    # Normalize the daily weights to sum to 1 over [first_day, as_of).
    last_day_weight = (1 - decay) / normalizer
    weight = when(age >= 1, last_day_weight * F.pow(decay, age - 1))

    def decayed_rate(value: Column) -> Column:
        """Return the weighted daily rate, smoothed so its logarithm stays finite for long-inactive users."""
        return F.sum(weight * value) + last_day_weight / 100

    return (
        user_days.filter(col("day") < label_date)
        .groupBy("user_id")
        .agg(
            total(when(age >= 1, event_count)).alias("events_so_far"),
            decayed_rate(event_count).alias("events_per_day"),
            decayed_rate(lit(1)).alias("active_share"),
            (1 / normalizer - F.max(weight) / (1 - decay)).alias("idle_share"),
            (F.sum(event_count) > threshold).alias("became_heavy"),
        )
        .filter(col("events_so_far").between(1, threshold))
    )


def _build_features(threshold: int) -> list[Column]:
    """Build distance-to-threshold and activity features, using rates because the training history is shorter."""
    remaining_events = threshold + 1 - col("events_so_far")
    return [
        log(remaining_events),
        log("events_per_day"),
        log("active_share"),
        col("idle_share"),
    ]
