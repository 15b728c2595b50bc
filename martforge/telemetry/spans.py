"""Compute step and run durations from timing spans. Duplicate spans and row order do not affect durations.

A span is *closed* if it has an end time. A run is *finished* if it has spans and all of them are closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, max_by

from martforge.functions.units import seconds
from martforge.operators.joins import salted_join

LOAD_DATA = "0_load_data"
OPTIMIZATION_OVERHEAD = "0_optimization_overhead"
CATEGORY_BASELINE = "1_category_baseline"
USER_PROFILING = "2_user_profiling"
WHALE_PRODUCTS = "3_whale_products"
WINDOW_RANKING = "4_window_ranking"
FINAL_AGGREGATION = "5_final_aggregation"
# Step names of the mart job as recorded in reports, in execution order.
STANDARD_STEPS = (
    LOAD_DATA,
    OPTIMIZATION_OVERHEAD,
    CATEGORY_BASELINE,
    USER_PROFILING,
    WHALE_PRODUCTS,
    WINDOW_RANKING,
    FINAL_AGGREGATION,
)

# Runs with the same values in these config columns are comparable.
RUN_CONFIG_COLUMNS = ("nodes", "optimized", "multiply")


def compute_step_times(spans: DataFrame) -> DataFrame:
    """Compute ``step_ms`` per run and step. A repeated step uses its latest closed span, even if it is negative."""
    return (
        spans.filter(col("end_ms").isNotNull())
        .groupBy("run_id", "step")
        .agg(max_by(col("end_ms") - col("start_ms"), "seq").alias("step_ms"))
    )


def compute_run_times(spans: DataFrame) -> DataFrame:
    """Compute each run's ``run_ms`` (earliest start to latest end), ``spans`` count and ``finished`` flag."""
    return spans.groupBy("run_id").agg(
        (F.max("end_ms") - F.min("start_ms")).alias("run_ms"),
        count("*").alias("spans"),
        bool_and(col("end_ms").isNotNull()).alias("finished"),
    )


def get_finished_runs(runs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the registered runs that finished, with their ``run_ms``."""
    return runs.join(
        compute_run_times(spans).filter("finished").select("run_id", "run_ms"), "run_id"
    )


def compute_run_durations(spans: DataFrame) -> DataFrame:
    """Compute each run's wall time in ``seconds`` (not the sum of its steps), or null if no span is closed."""
    return compute_run_times(spans).select(
        "run_id", seconds(col("run_ms")).alias("seconds")
    )


def compute_step_durations(spans: DataFrame) -> DataFrame:
    """Compute ``seconds`` for each step with a closed span, along with its run's wall time as ``run_seconds``."""
    return salted_join(
        compute_step_times(spans), compute_run_times(spans), ["run_id"], weight="spans"
    ).select(
        "run_id",
        "step",
        seconds(col("step_ms")).alias("seconds"),
        seconds(col("run_ms")).alias("run_seconds"),
    )
