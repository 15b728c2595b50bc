"""Many-to-one joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle.
That excludes the common case of a lookup that was just aggregated by the join key, so hot keys are
salted explicitly here.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from martforge.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES = 64 * 1024**2
ROWS_PER_SALT = 200_000
# This many salts per shuffle task is enough to distribute a key across all tasks.
SALTS_PER_TASK = 8
# Salt at most N keys per task to bound the size of the hot-key broadcast. Any key left out by this cap accounts
# for at most 1/N of an average task's rows, regardless of table size.
HOT_KEYS_PER_TASK = 4

_HASH_ENTRY_BYTES = 32
_SAMPLES_PER_SALT = 50
_MAX_SALT_COLUMNS = 3
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def may_be_hot(most_rows: int | None) -> bool:
    """Return whether a key with up to ``most_rows`` rows (``None`` if unknown) could overload one task."""
    return most_rows is None or most_rows > ROWS_PER_SALT


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Return ``rows.join(lookup, join_keys, how)``, salting hot keys to distribute them across tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Only the lookup rows of hot keys are
    replicated. Hot keys are detected by counting ``rows``, unless the caller provides a hint:

    - ``weight`` names a lookup column with each key's approximate row count. The lookup must then contain
      every hot key.
    - ``most_rows`` is a measured upper bound on the rows per key. Salting is skipped if it rules out hot keys.

    An inaccurate hint affects load balancing, never correctness. No Spark job is triggered.
    """
    join_keys = list(join_keys)
    if not may_be_hot(most_rows):
        return _restore_column_order(rows.join(lookup, join_keys, how), rows)
    key_counts = (
        lookup.select(*join_keys, weight)
        if weight
        else rows.groupBy(*join_keys).count()
    )
    return _salted_join(
        rows, lookup, join_keys, how, _find_hot_keys(key_counts, join_keys)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join a large table to a lookup, broadcasting the lookup to avoid a shuffle when it is small enough.

    The lookup is eagerly materialized and its size estimated. Up to ``BROADCAST_BYTES`` it is broadcast;
    otherwise the join is salted as in :func:`salted_join`. AQE would only learn the size after shuffling
    ``rows``. Inner and left semi joins also push a range filter on the first join key down to the scan,
    if that key is an integer.
    """
    join_keys = list(join_keys)
    metric_exprs = {"size": F.sum(_estimate_row_bytes(lookup))}
    if how in ("inner", "left_semi") and isinstance(
        lookup.schema[join_keys[0]].dataType, IntegralType
    ):
        metric_exprs |= {"lowest": F.min(join_keys[0]), "highest": F.max(join_keys[0])}
    materialized_lookup, metrics = materialize_with_metrics(
        lookup, "lookup", **metric_exprs
    )
    if "lowest" in metrics:
        rows = rows.filter(
            col(join_keys[0]).between(metrics["lowest"], metrics["highest"])
        )
    if (metrics["size"] or 0) <= BROADCAST_BYTES:
        return _restore_column_order(
            rows.join(broadcast(materialized_lookup), join_keys, how), rows
        )
    if weight:
        return salted_join(rows, materialized_lookup, join_keys, how, weight)
    # A sample is enough to detect hot keys and avoids shuffling all the other keys. Materialize the result
    # because both sides of the join must use the same estimate.
    fraction = min(1.0, _SAMPLES_PER_SALT / ROWS_PER_SALT)
    key_counts = (
        rows.select(*join_keys)
        .sample(fraction)
        .groupBy(*join_keys)
        .agg(count("*") / fraction)
    )
    return _salted_join(
        rows,
        materialized_lookup,
        join_keys,
        how,
        materialize(_find_hot_keys(key_counts, join_keys), "hot-keys"),
    )


def _find_hot_keys(key_counts: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the keys with too many rows for one task, along with their salt count (``_salts``)."""
    conf = key_counts.sparkSession.conf
    num_tasks = int(
        conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    return (
        key_counts.toDF(*join_keys, "_rows")
        .filter(col("_rows") > ROWS_PER_SALT)
        .orderBy(desc("_rows"), *join_keys)
        .limit(math.ceil(HOT_KEYS_PER_TASK * num_tasks))
        .select(
            *join_keys,
            least(
                ceil(col("_rows") / ROWS_PER_SALT), lit(SALTS_PER_TASK * num_tasks)
            ).alias("_salts"),
        )
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), join_keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    num_salts = coalesce("_salts", lit(1))
    # Hashing row values distributes a key confined to one partition, and the partition ID separates identical rows.
    # Both are stable across task retries. Null keys never match, so they can take any salt.
    row_hash = xxhash64(spark_partition_id(), *_select_salt_columns(rows, join_keys))
    has_null_key = reduce(or_, (col(key).isNull() for key in join_keys))
    salted_rows = add_salt(
        rows, when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    )
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return _restore_column_order(
        salted_rows.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt"), rows
    )


def _select_salt_columns(rows: DataFrame, join_keys: list[str]) -> list[str]:
    """Select a few non-key columns to hash, narrow types first, as hashed columns cannot be pruned from the scan."""
    candidates = [
        field
        for field in rows.schema
        if field.name not in join_keys and isinstance(field.dataType, AtomicType)
    ]
    candidates.sort(
        key=lambda field: isinstance(field.dataType, (StringType, BinaryType))
    )
    return [field.name for field in candidates[:_MAX_SALT_COLUMNS]]


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of a row in a broadcast hash table."""
    return _HASH_ENTRY_BYTES + sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(slot_bytes + octet_length(value), slot_bytes)
    if isinstance(data_type, AtomicType):
        return slot_bytes
    if isinstance(data_type, StructType):
        return slot_bytes + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            ),
            slot_bytes,
        )
    raise TypeError(
        f"cannot bound the size of a lookup column of type {data_type.simpleString()}"
    )


def _restore_column_order(joined: DataFrame, rows: DataFrame) -> DataFrame:
    """Restore the column order of ``rows`` after a join has moved the join keys to the front."""
    left_cols = rows.columns
    return joined.select(
        *left_cols, *(name for name in joined.columns if name not in left_cols)
    )
