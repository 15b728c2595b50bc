"""Helpers for passing input columns through an operator without name collisions.

Input columns are packed into a single ``row`` struct so they cannot collide with the operator's intermediate
columns. A result column overwrites an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, transform, xxhash64

ROW_KEY = ["origin_hash", "text_hash"]


def wrap_rows(df: DataFrame, **intermediate_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the intermediate columns alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in intermediate_cols.items()),
    )


def unwrap_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by :func:`wrap_rows` and add the result columns."""
    input_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            input_cols
            | {name.lower(): column.alias(name) for name, column in result_cols.items()}
        ).values()
    )


def row_key(text_col: Column | str, *origin_cols: Column | str) -> dict[str, Column]:
    """Build the ``ROW_KEY`` columns used to join results back to their source row.

    Unlike an id, they are never null and distinguish different texts that share an id. Unlike a hash of the
    text alone, they do not turn a heavily duplicated text into a hot key.
    """
    return dict(zip(ROW_KEY, (xxhash64(*origin_cols), xxhash64(text_col)), strict=True))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]
