"""Comparing a query's result with that of plain SQL in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

CLEAN_EVENTS_SQL = """
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
"""


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view for each table in the folder, and the view ``clean_events``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    if Path(data_dir, "shop_events.parquet").exists():
        connection.sql(f"CREATE VIEW clean_events AS {CLEAN_EVENTS_SQL}")
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """The rows of a statement over the folder's tables."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """The result has the statement's columns, types and rows, in any row order."""
    with connect_duckdb(data_dir) as connection:
        assert_tables_equal(result.toArrow(), connection.sql(sql).to_arrow_table())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Equal up to row order and to the rounding error of sums."""
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ], f"{actual.schema} differs from {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(
        expected.cast(pa.schema(f.with_nullable(True) for f in actual.schema))
    )
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for row, (got, wanted) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            ):
                assert _is_close(
                    got, wanted
                ), f"{name} should be {wanted} in {actual.take([row]).to_pylist()}"


def collect_rows(result: DataFrame) -> list[tuple]:
    """The rows as plain tuples, in the result's order."""
    return [tuple(row) for row in result.collect()]


def get_physical_plan(result: DataFrame) -> str:
    """The physical plan as text. It is final once the result has been collected."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return str(data_type).removeprefix("large_")


def _sort_table(table: pa.Table) -> pa.Table:
    """Sorted by the exact columns first, so that rounding error cannot change the order."""
    flat = [field for field in table.schema if not pa.types.is_nested(field.type)]
    order = sorted(flat, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in order])


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
