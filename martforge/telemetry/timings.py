"""Reshape the step timings of reports into a run-by-step matrix for tables and heatmaps.

Runs are never merged, even if they share a label. Step names are matched exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    map_keys,
    map_values,
    sequence,
    size,
    try_element_at,
    when,
)

from martforge.functions.units import format_one_decimal
from martforge.operators.joins import lookup_join
from martforge.operators.ordered import with_position

SLOW_STEP_FRACTION = 0.5


def get_step_names(reports: DataFrame) -> DataFrame:
    """Return each distinct step name with its 1-based position in code-point order and its report count."""
    report_counts = (
        _explode_step_names(reports).groupBy("step").agg(count("*").alias("runs"))
    )
    indexed_steps = with_position(report_counts, ["step"], "step_no")
    return indexed_steps.select("step", col("step_no").cast("int"), "runs")


def build_timing_matrix(
    reports: DataFrame,
    steps: Sequence[str] | None = None,
    id_cols: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Pivot timings to one row per run and one column of seconds per step, filling missing steps with 0.

    ``steps`` defaults to all step names, sorted. Use :func:`build_heatmap_cells` when step cardinality is high.
    """
    if steps is None:
        steps = sorted(
            row.step for row in _explode_step_names(reports).distinct().collect()
        )
    return reports.select(
        *id_cols,
        "experiment",
        *(_get_step_seconds(lit(step)).alias(step) for step in steps),
    )


def build_heatmap_cells(
    reports: DataFrame,
    id_cols: Sequence[str] = ("run_id",),
    slow_fraction: float = SLOW_STEP_FRACTION,
) -> DataFrame:
    """Build the dense matrix in long format: one row per run and step seen in any run, with 0 for missing steps.

    ``label`` is the cell's display text, and ``is_hot`` flags cells strictly above ``slow_fraction`` of the
    maximum duration.
    """
    steps = get_step_names(reports).drop("runs")
    step_count = steps.count()
    # Missing steps are filled with 0, which becomes the maximum if all timings are negative.
    has_missing_step = (
        coalesce(size(array_compact(map_values("stages_timing"))), lit(0)) < step_count
    )
    run_max = greatest(
        array_max(map_values("stages_timing")), when(has_missing_step, 0.0)
    )
    max_seconds = reports.agg(F.max(run_max)).scalar()

    cells = reports.withColumn(
        "step_no", explode(sequence(lit(1), lit(max(step_count, 1))))
    )
    seconds = _get_step_seconds(col("step"))
    return lookup_join(cells, steps, ["step_no"]).select(
        *id_cols,
        "step",
        "experiment",
        seconds.alias("seconds"),
        format_one_decimal(seconds).alias("label"),
        (seconds > slow_fraction * max_seconds).alias("is_hot"),
    )


def _explode_step_names(reports: DataFrame) -> DataFrame:
    return reports.select(explode(map_keys("stages_timing")).alias("step"))


def _get_step_seconds(step: Column) -> Column:
    return coalesce(try_element_at("stages_timing", step), lit(0.0))
