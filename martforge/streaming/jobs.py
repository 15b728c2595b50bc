"""Shared streaming utilities: the file source, exactly-once sinks and query lifecycle management."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martforge.session import session_settings
from martforge.sources.scratch import scratch_scope
from martforge.sources.store import RetentionPolicy, TableStore
from martforge.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

# Evict expired state in the next data batch instead of running an extra, empty micro-batch.
_QUERY_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
_AQE_SETTING = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamJob:
    """The streaming queries of one job, defined but not started."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, with an optional trigger such as ``processingTime="1 minute"``."""
        # Each query copies the session configuration when it starts.
        with session_settings(self.spark, _QUERY_SETTINGS):
            return [
                (writer.trigger(**trigger) if trigger else writer).start()
                for writer in self.writers
            ]

    def drain(self) -> None:
        """Process all available input, then stop. Intended for scheduled runs."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
                _warn_of_dropped_groups(query)
        finally:
            for query in queries:
                query.stop()


def read_inbox(
    spark: SparkSession, input_dir: str, table: str = "shop_events"
) -> DataFrame:
    """Stream Parquet files from subdirectories of ``input_dir`` using the table's declared schema.

    Each delivery should be published atomically, by renaming a completed directory, and contain all table columns.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def store_sink(
    stream: DataFrame, output: str, merge_fn: Callable[[TableStore, DataFrame], None]
) -> DataStreamWriter:
    """Build a sink that merges each micro-batch into the store at ``output`` exactly once.

    The batch ID is committed with the tables, making writes idempotent. If Spark stops before updating
    its checkpoint and replays a batch, the stored ID shows that it has already been committed.
    """
    retention = RetentionPolicy()
    # Stateful queries disable AQE. Restore the session's setting for the merge, which is a regular batch job.
    aqe_conf = {_AQE_SETTING: stream.sparkSession.conf.get(_AQE_SETTING)}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = TableStore(spark, output)
        # The query ID is tied to the checkpoint. Batch IDs from another checkpoint refer to different data.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_id = store.progress.get("batch", -1)
        if store.progress.setdefault("query", query_id) != query_id or batch_id not in (
            last_id,
            last_id + 1,
        ):
            raise RuntimeError(
                f"{output} (batch {last_id}) and its checkpoint (batch {batch_id}) do not belong together"
            )
        if batch_id == last_id:
            # Already committed, but the batch must still run so stateful operators persist their state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark), session_settings(spark, aqe_conf):
            merge_fn(store, batch)
        store.progress["batch"] = batch_id
        store.commit()
        retention.after_commit(store)

    return stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", _checkpoint_path(output)
    )


def folder_sink(stream: DataFrame, output: str, name: str) -> DataStreamWriter:
    """Build a sink that appends a stream to the plain Parquet directory ``<output>/<name>`` exactly once."""
    writer = stream.writeStream.format("parquet").option("path", f"{output}/{name}")
    return writer.option("checkpointLocation", _checkpoint_path(output, name))


def _warn_of_dropped_groups(query: StreamingQuery) -> None:
    num_dropped = sum(
        op.numRowsDroppedByWatermark
        for batch in query.recentProgress
        for op in batch.stateOperators
    )
    if num_dropped:
        log.warning(
            "a delivery came out of order: %d of its groups were for windows that had already closed",
            num_dropped,
        )


def _checkpoint_path(output: str, name: str = "store") -> str:
    """Return a query's checkpoint path, colocated with its output so both are retained and moved together."""
    return f"{output}/checkpoints/{name}"
