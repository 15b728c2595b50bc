"""Extracts of cleaned events that preserve each user's complete history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from martforge.operators.by_user import slice_count
from martforge.sources.store import TableStore, publish

EVENTS_TABLE = "events"
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 1

_HASH_BUCKETS = 2**53


def user_slice(user_id: Column, slices: int) -> Column:
    """Return a user's zero-based hash partition, which depends only on the ID and the number of slices."""
    return pmod(xxhash64(user_id), lit(slices)).cast("int")


def store_by_user(
    events: DataFrame, output: str, slices: int | None = None
) -> DataFrame:
    """Write events partitioned by ``slice_no`` (four partitions per core by default) and return the stored table.

    All of a user's events are in one partition. A partition skewed by a very active user is written by many tasks.
    """
    slices = slices or slice_count(events.sparkSession)
    store = TableStore(events.sparkSession, output)
    sliced_events = events.withColumn("slice_no", user_slice(col("user_id"), slices))
    stored_events = store.replace(EVENTS_TABLE, sliced_events, partition_by="slice_no")
    store.progress["slices"] = slices
    store.commit()
    return stored_events


def read_user_history(spark: SparkSession, path: str, user_id: int) -> DataFrame:
    """Read one user's events written by :func:`store_by_user`, scanning only that user's partition."""
    store = TableStore(spark, path)
    events = store.read(EVENTS_TABLE)
    user_id_lit = lit(user_id).cast(events.schema["user_id"].dataType)
    return events.filter(
        (col("slice_no") == user_slice(user_id_lit, store.progress["slices"]))
        & (col("user_id") == user_id_lit)
    )


def sample_users(
    events: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample a fraction of users, keeping all of their events so that activity thresholds remain valid.

    Users are selected by hashing the seed and user ID, so the sample is uniform, is independent of
    row order and requires no shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    hash_bucket = pmod(xxhash64(lit(seed).cast("long"), "user_id"), lit(_HASH_BUCKETS))
    return events.filter(hash_bucket < int(fraction * _HASH_BUCKETS))


def store_user_sample(
    events: DataFrame,
    output: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Write the result of :func:`sample_users` and return the stored table."""
    return publish(sample_users(events, fraction, seed), output, EVENTS_TABLE)
