"""Predict the mart job's run time from its configuration, for capacity and cost planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit, percentile_approx

from martforge.functions.times import midnight
from martforge.functions.units import seconds
from martforge.models.regression import fit_linear_regression
from martforge.telemetry.spans import RUN_CONFIG_COLUMNS, get_finished_runs


def fit_run_time_model(finished_runs: DataFrame) -> Column:
    """Fit on finished runs and return the predicted seconds as an expression over the run configuration.

    The model follows Amdahl's law: a fixed cost and a data-dependent cost, each with a serial and a parallel
    part, fitted per mode. This lets it extrapolate to unseen configurations. It fits each configuration's
    median to ignore occasional stalled runs, and minimizes relative error so long runs do not dominate.
    """
    medians = finished_runs.groupBy(*RUN_CONFIG_COLUMNS).agg(
        seconds(percentile_approx("run_ms", 0.5)).alias("seconds"),
        count("*").alias("runs"),
    )
    scale_factor = greatest("multiply", lit(1))
    num_nodes = greatest("nodes", lit(1))
    base_features = [scale_factor, 1 / num_nodes, scale_factor / num_nodes]
    optimized = col("optimized").cast("int")
    features = [
        *base_features,
        optimized,
        *(optimized * feature for feature in base_features),
    ]
    weight = col("runs") / greatest("seconds", lit(1.0)) ** 2
    return fit_linear_regression(medians, features, col("seconds"), weight)


def backtest_run_times(runs: DataFrame, spans: DataFrame, cutoff: date) -> DataFrame:
    """Train on runs started before ``cutoff`` and return actual and predicted durations for the rest."""
    finished_runs = get_finished_runs(runs, spans)
    is_train = col("started_at") < midnight(cutoff)
    prediction = fit_run_time_model(finished_runs.filter(is_train))
    return finished_runs.filter(~is_train).select(
        "run_id",
        seconds(col("run_ms")).alias("actual_seconds"),
        prediction.alias("predicted_seconds"),
    )
