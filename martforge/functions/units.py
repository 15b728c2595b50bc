"""Unit conversion, rounding and label formatting for run telemetry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, format_string, initcap, lit

BYTES_PER_MIB = 1024**2
BYTES_PER_GIB = 1024**3


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def bytes_to_mib(size_bytes: Column | str) -> Column:
    """Convert bytes to MiB without rounding, treating null as 0."""
    return coalesce_zero(size_bytes) / BYTES_PER_MIB


def seconds(milliseconds: Column) -> Column:
    """Convert milliseconds to seconds without rounding."""
    return milliseconds / 1000


def two_places(value: Column | str) -> Column:
    """Round to two decimal places for reports, using half-even rounding and treating null as 0."""
    return bround(coalesce_zero(value), 2)


def format_one_decimal(value: Column) -> Column:
    """Format a number with one decimal place, such as ``3.0``."""
    return format_string("%.1f", value)


def experiment_label(nodes: Column, optimized: Column) -> Column:
    """The label of a run's setting, such as ``3Node_Opt-True``."""
    return format_string("%dNode_Opt-%s", nodes, initcap(optimized.cast("string")))
