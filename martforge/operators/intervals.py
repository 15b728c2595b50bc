"""Point-in-interval range joins, implemented as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    log2,
    sequence,
    when,
)

from martforge.operators.joins import salted_join

# Bin size grows by a factor of 2**_SCALE_STEP from one scale to the next.
_SCALE_STEP = 4
_MAX_SCALE = 63
_UNBOUNDED_END = 2**63 - 1


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    point_col: str,
    start_col: str,
    end_col: str,
    max_points: int | None = None,
) -> DataFrame:
    """Inner join on ``keys`` and ``start_col <= point_col < end_col``, all integers. A null end is unbounded.

    Joining on the keys alone would produce a Cartesian product within each key. Instead, each interval is
    assigned to the one or two bins it overlaps at the finest scale that fits its length, and each point
    probes its own bin at every scale used by its key (at most 17).
    ``max_points`` is an optional upper bound on the number of points per key.
    """
    keys = list(keys)
    inclusive_end = coalesce(col(end_col) - 1, lit(_UNBOUNDED_END))
    length = inclusive_end.cast("double") - col(start_col) + 1
    scale = least(ceil(log2(length) / _SCALE_STEP) * _SCALE_STEP, lit(_MAX_SCALE)).cast(
        "int"
    )
    scaled = intervals.filter(col(start_col) <= inclusive_end).withColumn(
        "_scale", scale
    )
    binned = scaled.withColumn(
        "_cell",
        explode(sequence(_bin_index(col(start_col)), _bin_index(inclusive_end))),
    )

    scales = scaled.select(*keys, "_scale").distinct()
    probes = salted_join(points, scales, keys, most_rows=max_points).withColumn(
        "_cell", _bin_index(col(point_col))
    )
    candidates = salted_join(
        probes, binned, [*keys, "_scale", "_cell"], most_rows=max_points
    )
    return candidates.filter(
        col(point_col).between(col(start_col), inclusive_end)
    ).drop("_scale", "_cell")


def compact_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    priority_col: str,
) -> DataFrame:
    """Compact heavily overlapping intervals, preserving the maximum ``priority_col`` at every point.

    Each interval is split into aligned bins with power-of-two sizes, and identical bins are merged.
    A point then falls in at most one bin of each size, regardless of how many intervals covered it.
    """
    first = -_bin_index(-col(start_col))
    stop = _bin_index(coalesce(end_col, lit(_UNBOUNDED_END)))
    # Keep a bin only if its sibling is not contained in the interval; otherwise their parent covers both.
    unpaired_bins = array_compact(
        array(when(first % 2 != 0, first), when(stop % 2 != 0, stop - 1))
    )
    bounds = {start_col: col("_cell"), end_col: col("_cell") + 1}
    return (
        intervals.withColumn("_scale", explode(sequence(lit(0), lit(_MAX_SCALE - 1))))
        .filter(first < stop)
        .withColumn("_cell", explode(unpaired_bins))
        .withColumns(
            {
                name: call_function("shiftleft", index, col("_scale"))
                for name, index in bounds.items()
            }
        )
        .groupBy(*keys, start_col, end_col)
        .agg(F.max(priority_col).alias(priority_col))
    )


def _bin_index(value: Column) -> Column:
    return call_function("shiftright", value, col("_scale"))
