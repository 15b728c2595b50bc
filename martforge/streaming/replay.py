"""Backfill by replaying stored rows, unchanged and in arrival order, through a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from martforge.operators.dates import split_load_dates
from martforge.session import session_settings
from martforge.sources.files import Folder
from martforge.sources.scratch import new_folder
from martforge.streaming.jobs import StreamJob, read_inbox

REPLAY_BATCHES = 3

_MAX_OPEN_FILES = 4
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class ReplayFeed:
    """Stages a table as numbered batches and publishes them one at a time to a scratch input directory."""

    def __init__(self, table: str, rows: DataFrame, batch_no: Column) -> None:
        spark = rows.sparkSession
        self._folder = Folder(spark, new_folder(spark, "feed"))
        # Concurrent output writers avoid sorting by batch before the partitioned write.
        with session_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
        ):
            rows.withColumn("batch", batch_no).write.partitionBy("batch").parquet(
                f"{self._folder.path}/waiting"
            )
        input_dir = Folder(spark, f"{self._folder.path}/inbox")
        input_dir.create()
        self.partitions = rows.rdd.getNumPartitions()
        self.stream = read_inbox(spark, input_dir.path, table)

    def release(self, batch_no: int) -> None:
        """Atomically move one staged batch into the input directory."""
        if self._folder.holds(f"waiting/batch={batch_no}"):
            self._folder.rename(f"waiting/batch={batch_no}", f"inbox/{batch_no}")


def build_delivery_feed(events: DataFrame, batches: int = REPLAY_BATCHES) -> ReplayFeed:
    """Build a feed of raw events batched by consecutive ``load_date`` ranges, without splitting any delivery."""
    boundary_dates = [days[0] for days in split_load_dates(events, batches)[1:]]
    batch_no = sum(
        ((col("load_date") >= start).cast("int") for start in boundary_dates), lit(0)
    )
    return ReplayFeed("shop_events", events, batch_no)


def replay_deliveries(
    events: DataFrame,
    build_job: Callable[[DataFrame, str], StreamJob],
    output: str,
    batches: int = REPLAY_BATCHES,
) -> None:
    """Replay historical events through the job returned by ``build_job(stream, output)``."""
    feed = build_delivery_feed(events, batches)
    _run_replay(build_job(feed.stream, output), [feed], batches)


def replay_records(
    tables: Mapping[str, DataFrame],
    build_job: Callable[..., StreamJob],
    output: str,
    batches: int = REPLAY_BATCHES,
) -> None:
    """Replay tables with no recorded arrival order through a job, hash-partitioning their rows into batches."""
    feeds = [
        ReplayFeed(name, df, pmod(xxhash64(*df.columns), lit(batches)))
        for name, df in tables.items()
    ]
    _run_replay(build_job(*(feed.stream for feed in feeds), output), feeds, batches)


def _run_replay(job: StreamJob, feeds: list[ReplayFeed], batches: int) -> None:
    # Spark checkpoints every state partition on every batch, however small, and never coalesces them.
    # Cap the shuffle partition count at what the input size and cluster parallelism require.
    target_partitions = max(
        job.spark.sparkContext.defaultParallelism,
        sum(feed.partitions for feed in feeds),
    )
    num_partitions = min(
        target_partitions, int(job.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    )
    with session_settings(
        job.spark, {_SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}
    ):
        for batch_no in range(batches):
            for feed in feeds:
                feed.release(batch_no)
            job.drain()
