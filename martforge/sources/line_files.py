"""Write DataFrames with one row per line back to text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, concat, lit, when

LINES_PER_PART = 250_000

_BYTE_ORDER_MARK = "\ufeff"


def write_parts(lines: DataFrame, output_dir: str, file_column: str) -> None:
    """Write ``raw_line`` to ``<file_column>=<value>/part=<part>``, sorted by ``line_no`` with nulls first.

    Lines are LF-terminated, so reading with an explicit LF separator preserves carriage returns. Readers strip a
    leading byte-order mark (BOM), so an extra one is prepended to an unnumbered first line that starts with a BOM.
    """
    line = col("raw_line")
    needs_bom = col("line_no").isNull() & line.startswith(_BYTE_ORDER_MARK)
    (
        lines.repartition(file_column, "part")
        .sortWithinPartitions(file_column, "part", asc_nulls_first("line_no"))
        .select(
            file_column,
            "part",
            when(needs_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line),
        )
        .write.partitionBy(file_column, "part")
        .text(output_dir)
    )
