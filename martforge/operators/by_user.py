"""Partition events by user so that per-user operations need no further shuffle.

Ordinary users are hash-partitioned, so each stays in one partition at any data volume. The few hot users that
would fill a partition on their own are detected by an initial count, split out and distributed evenly.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any, NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from martforge.operators.mart import HEAVY_THRESHOLD, heavy_user_keys, user_activity

log = logging.getLogger(__name__)

SLICES_PER_CORE = 4
# Users at or below this row count are never worth splitting across partitions.
MIN_HOT_ROWS = 1000

# Hot users get this multiple of their proportional share of partitions, capped at the partition count.
_HOT_SPREAD_FACTOR = 3


class UserPartitionedEvents(NamedTuple):
    """Events split into ``ordinary`` users, partitioned by user, and ``hot`` users, distributed evenly.

    ``size`` is the total event count and ``hot_sizes`` the count per hot user. There are fewer hot users than
    partitions.
    """

    ordinary: DataFrame
    hot: DataFrame
    size: int
    hot_sizes: Mapping[Any, int]

    @property
    def rows(self) -> DataFrame:
        """All events, without repartitioning."""
        return self.ordinary.union(self.hot)

    def per_user(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a transform that processes each user independently, without shuffling ordinary users' events."""
        return transform(self.ordinary).union(transform(self.hot))

    def heavy_activity(self, threshold: int = HEAVY_THRESHOLD) -> DataFrame:
        """Filter to heavy users' events without a shuffle or broadcast."""
        heavy_users = heavy_user_keys(user_activity(self.ordinary), threshold).hint(
            "shuffle_hash"
        )
        is_hot_and_heavy = col("user_id").isin(
            [user for user, count in self.hot_sizes.items() if count > threshold]
        )
        return self.ordinary.join(heavy_users, "user_id", "left_semi").unionByName(
            self.hot.filter(is_hot_and_heavy)
        )


def slice_count(spark: SparkSession, partitions_per_core: int = SLICES_PER_CORE) -> int:
    """Return the partition count that gives each core in the cluster ``partitions_per_core`` partitions."""
    return partitions_per_core * spark.sparkContext.defaultParallelism


def partition_by_user(
    events: DataFrame,
    key: str = "user_id",
    slices: int | None = None,
    size: int | None = None,
) -> UserPartitionedEvents:
    """Repartition events by user, with four partitions per core by default.

    A user is hot if they have more rows than an average partition. Detecting them triggers a Spark job.
    Pass the total event count as ``size``, if known, to avoid summing the per-user counts.
    """
    slices = slices or slice_count(events.sparkSession)
    user_counts = events.groupBy(key).count()
    total_expr = user_counts.agg(F.sum("count")).scalar() if size is None else lit(size)
    top_users = (
        user_counts.withColumn("total", total_expr).orderBy(desc("count")).take(slices)
    )
    total = top_users[0]["total"] if top_users else 0
    isolated = {
        user: count
        for user, count, _ in top_users
        if user is None or count > max(total / slices, MIN_HOT_ROWS)
    }
    hot_sizes = {user: count for user, count in isolated.items() if user is not None}
    hot_partitions = min(
        slices,
        max(
            1,
            math.ceil(
                _HOT_SPREAD_FACTOR * slices * sum(isolated.values()) / max(1, total)
            ),
        ),
    )
    is_hot = col(key).isNull() | col(key).isin(list(hot_sizes))
    ordinary = events.filter(~is_hot).repartition(slices, key)
    hot = events.filter(is_hot).repartition(hot_partitions)
    return UserPartitionedEvents(ordinary, hot, total, hot_sizes)


@contextmanager
def kept_by_user(
    events: DataFrame,
    slices: int | None = None,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    size: int | None = None,
) -> Iterator[UserPartitionedEvents]:
    """Yield the events partitioned by user and cached, and unpersist them on exit.

    The source is read once into a temporary cache, which is released once the partitioned cache is populated.
    Both retain lineage, so blocks lost with an executor are recomputed. See :func:`partition_by_user` for ``size``.
    """
    with ExitStack() as stack:
        with cached(events, storage_level):
            partitioned = partition_by_user(events, slices=slices, size=size)
            for df in (partitioned.ordinary, partitioned.hot):
                stack.enter_context(cached(df, storage_level))
            log.info("keeping %d events in the cache", partitioned.rows.count())
        yield partitioned


@contextmanager
def cached(
    df: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. If it is already cached, reuse that cache and leave it in place."""
    with ExitStack() as stack:
        if df.storageLevel == StorageLevel.NONE:
            stack.callback(df.persist(storage_level).unpersist)
        yield df
