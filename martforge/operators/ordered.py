"""Ordered window computations that avoid processing an entire group in one task.

A window partitioned by a key sorts all rows of that key in one task. Here each group is split into
slices, the window runs within each slice, and only per-slice summary rows are combined across the group.
``slice_expr`` is any expression that is non-decreasing in the sort order, such as a timestamp truncated to the hour.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    floor,
    lag,
    lead,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    shiftright,
    signum,
    when,
)

from martforge.sources.scratch import materialize_with_metrics

_BUCKETS_PER_LOG_UNIT = 64
# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33


def log_bucket(value: Column) -> Column:
    """Map a number to a logarithmic bucket about 1.6% wide. Fewer than 100,000 buckets cover all doubles."""
    return floor(
        signum(value)
        * least(log1p(F.abs(value.cast("double"))), lit(710.0))
        * _BUCKETS_PER_LOG_UNIT
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_expr: Column,
    slice_expr: Column,
    agg_fn: Callable[[str], Column],
    value_exprs: Mapping[str, Column],
    totals: bool = False,
) -> DataFrame:
    """Add a per-group running aggregate for each of ``value_exprs``, including the current row and its ties.

    ``agg_fn`` is ``F.sum``, ``F.max`` or ``F.min``, and ``order_expr`` must not be null. With ``totals``,
    the aggregate over the whole group is also added as ``<name>_total``. ``df`` is read twice.
    """
    sliced = df.withColumns({"_slice": slice_expr, "_order": order_expr, **value_exprs})
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        asc_nulls_first("_order")
    )
    total_names = {f"{name}_total": name for name in value_exprs} if totals else {}

    # Prepend a seed row to each slice with the aggregate of all preceding slices.
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(*(agg_fn(name).alias(name) for name in value_exprs))
        .select(
            *group_cols,
            "_slice",
            *(agg_fn(name).over(preceding_window).alias(name) for name in value_exprs),
            *(
                agg_fn(name).over(unbounded_window).alias(total_name)
                for total_name, name in total_names.items()
            ),
        )
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(slice_window)
                for name in [*value_exprs, *total_names]
            }
        )
        .filter(col("_order").isNotNull())
        .drop("_slice", "_order")
    )


def compute_median_bounds(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact ``lower_middle`` and ``upper_middle`` of each group from its value counts.

    The two are equal when the group's size is odd. The conventional median is their mean.
    """
    cumulative_counts = with_running_aggregates(
        histogram,
        group_cols,
        col(value_col),
        log_bucket(col(value_col)),
        F.sum,
        {"_seen": col(count_col)},
        totals=True,
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.min(when(2 * col("_seen") >= col("_seen_total"), col(value_col))).alias(
            "lower_middle"
        ),
        F.min(when(2 * col("_seen") > col("_seen_total"), col(value_col))).alias(
            "upper_middle"
        ),
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    slice_expr: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value_col``, or null for the first row of a group.

    ``order_cols`` must uniquely identify rows within a group, and ``value_col`` must not contain nulls.
    """
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    lagged = df.withColumn("_slice", slice_expr).withColumns(
        {
            output_col: lag(value_col).over(slice_window),
            "_is_last": lead(value_col).over(slice_window).isNull(),
        }
    )
    # Only the first and last rows of each slice go through the group-wide window.
    is_boundary = col(output_col).isNull() | col("_is_last")
    group_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    boundary_rows = lagged.filter(is_boundary).withColumn(
        output_col, coalesce(output_col, lag(value_col).over(group_window))
    )
    return (
        lagged.filter(~is_boundary)
        .unionByName(boundary_rows)
        .drop("_slice", "_is_last")
    )


def with_position(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number in the given order, using a distributed sort instead of a global window.

    The sorted rows are eagerly materialized because range partition boundaries are sampled and would change
    on recomputation. The offsets table has only one row per partition.
    """
    local_position = col("_id") % (1 << _ROW_BITS) + 1
    sorted_df = df.orderBy(*order_cols).withColumn("_id", monotonically_increasing_id())
    sorted_df = sorted_df.withColumn("_range", shiftright("_id", _ROW_BITS))
    sorted_df, metrics = materialize_with_metrics(
        sorted_df, "sorted", last_range=F.max("_range")
    )
    if not metrics["last_range"]:
        return sorted_df.select(*df.columns, local_position.alias(output_col))
    offsets = (
        sorted_df.groupBy("_range")
        .count()
        .select(
            "_range",
            (F.sum("count").over(Window.orderBy("_range")) - col("count")).alias(
                "_offset"
            ),
        )
    )
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_offset") + local_position).alias(output_col)
    )
