"""Tables whose recent rows can still be updated, e.g. when a late event extends a visit or converts a cart.

Each table is stored in two parts. *Finalized* rows are append-only. *Open* rows cover only the last few
days and are recomputed with the events of each micro-batch. Both parts are committed atomically, so
readers always see the current value of every row, whereas a watermarked stream in append mode would
delay results by days.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from martforge.functions.times import midnight
from martforge.sources.store import TableStore
from martforge.streaming.jobs import store_sink

log = logging.getLogger(__name__)


def finalizing_sink(
    df: DataFrame,
    output: str,
    combine: Callable[[DataFrame], DataFrame],
    open_until: Column,
    allowed_days: int,
) -> DataStreamWriter:
    """Build a sink that uses ``combine`` to merge each batch of on-time rows with the open rows at ``output``.

    ``df`` must have ``load_date`` plus the columns that ``combine`` accepts and returns. ``open_until`` is the
    latest event time that could update a row. The row is finalized once no such event can arrive on time.
    """

    def merge_batch(store: TableStore, batch_df: DataFrame) -> None:
        min_date, max_date = batch_df.agg(
            F.min("load_date"), F.max("load_date")
        ).first()
        if min_date is None:
            return
        prev_date = date.fromisoformat(
            store.progress.get("last_delivery", min_date.isoformat())
        )
        if min_date < prev_date:
            log.warning(
                "the delivery of %s came after that of %s and cannot change settled rows",
                min_date,
                prev_date,
            )
        last_delivery = max(max_date, prev_date)
        store.progress["last_delivery"] = last_delivery.isoformat()

        new_rows = batch_df.drop("load_date").withColumn("is_open", lit(True))
        open_rows = (
            store.read("recent", new_rows.schema)
            .select(*new_rows.columns)
            .union(new_rows)
            .filter("is_open")
        )
        combined = combine(open_rows.drop("is_open"))
        watermark = midnight(last_delivery - timedelta(days=allowed_days))
        recent = store.replace(
            "recent", combined.withColumn("is_open", open_until >= watermark)
        )
        store.append("settled", recent.filter(~col("is_open")).drop("is_open"))

    return store_sink(df, output, merge_batch)


def read_finalized_and_open(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Return the union of the finalized and open rows at ``output``."""
    store = TableStore(spark, output)
    open_rows = (
        store.read("recent", f"{schema}, is_open boolean")
        .filter("is_open")
        .drop("is_open")
    )
    return store.read("settled", schema).unionByName(open_rows)
