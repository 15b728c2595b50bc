"""A Parquet table store with atomic multi-table commits.

Overwriting a directory in place leaves it unreadable if the job fails midway, and cannot update two
tables atomically. Instead, every write goes to a new directory, and a small versioned commit file
records the active directories and the job's progress::

    <root>/_commits/000000007.json
    <root>/<table>/write=<id>/[<column>=<value>/]part-*.parquet

Files are immutable. A store supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from martforge.operators.joins import lookup_join
from martforge.sources.files import Folder
from martforge.sources.tables import create_small_table

# Each upsert is stored as a separate write. Above this threshold, the most recent writes are compacted.
MAX_UPSERTS = 8
# Superseded directories are retained for this many more commits so in-flight readers can finish.
KEPT_COMMITS = 20


@dataclass
class _TableMetadata:
    schema: dict
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


class TableStore:
    """A snapshot of the tables under ``root`` as of the latest commit.

    Changes are visible to this instance immediately, and to other readers after :meth:`commit`.
    ``progress`` holds job-defined metadata and is committed atomically with the tables.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._commits = Folder(spark, f"{root}/_commits")
        self._version = self._last_version()
        manifest = (
            json.loads(self._commits.read_text(_commit_name(self._version)))
            if self._version
            else {}
        )
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self.own_writes: set[str] = set()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(
        self,
        name: str,
        schema: str | StructType | None = None,
        partitions: Iterable | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions.

        If the table does not exist, return an empty DataFrame with ``schema``, or raise if none is given.
        """
        if name not in self._tables:
            if schema is None:
                raise FileNotFoundError(f"no table {name!r} in {self.root}")
            return create_small_table(self.spark, [], schema)
        table = self._tables[name]
        folders = table.folders
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        if table.key and len(folders) > 1:
            return _get_latest_records(self._numbered_writes(name, folders), table.key)
        return self._open(name, folders)

    def look_up(
        self, name: str, keys_df: DataFrame, schema: str | StructType
    ) -> DataFrame:
        """Semi-join a table on all columns of ``keys_df``, which must be key columns if the table has a key.

        Writes are filtered before deduplication, so the table is not shuffled unless ``keys_df`` is too large
        to broadcast. Row groups outside the value range of the first column are skipped.
        """
        if name not in self._tables:
            return create_small_table(self.spark, [], schema)
        table = self._tables[name]
        writes = (
            self._numbered_writes(name, table.folders)
            if table.key
            else self._open(name, table.folders)
        )
        matched = lookup_join(writes, keys_df.distinct(), keys_df.columns, "left_semi")
        return (
            _get_latest_records(matched, table.key)
            if table.key and len(table.folders) > 1
            else matched.drop("_write")
        )

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the whole table and return it. ``partition_by`` must be a non-null date or integer column."""
        table, new_folders = self._write(name, rows, partition_by)
        table.folders = new_folders
        return self._open(name, new_folders)

    def replace_partitions(self, name: str, rows: DataFrame, partition_by: str) -> None:
        """Replace only the partitions present in ``rows`` (dynamic partition overwrite)."""
        table, new_folders = self._write(name, rows, partition_by)
        replaced = {_parse_partition_value(folder) for folder in new_folders}
        table.folders = [
            folder
            for folder in table.folders
            if _parse_partition_value(folder) not in replaced
        ] + new_folders

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append to the table and return the written rows."""
        table, new_folders = self._write(name, rows, partition_by)
        table.folders += new_folders
        return self._open(name, new_folders)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, which must be unique on ``key``, and return the written rows."""
        written_df = self.append(name, rows.sortWithinPartitions(*key))
        self._tables[name].key = list(key)
        if len(self._tables[name].folders) > MAX_UPSERTS:
            self._merge_latest_writes(name)
        return written_df

    def commit(self) -> None:
        """Commit all changes atomically. Fails if another writer has committed in the meantime."""
        manifest = {
            "tables": {name: asdict(table) for name, table in self._tables.items()},
            "progress": self.progress,
        }
        temp_name = f"draft-{uuid4().hex}"
        self._commits.write_text(temp_name, json.dumps(manifest, indent=1))
        self._commits.rename(temp_name, _commit_name(self._version + 1))
        self._version += 1

    def used_writes(self) -> set[str]:
        """Return the ``<table>/write=<id>`` directories referenced by the current snapshot."""
        return {
            f"{name}/{folder.split('/')[0]}"
            for name, table in self._tables.items()
            for folder in table.folders
        }

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and orphaned writes, which are safe to delete while no job is running."""
        writes = {
            f"{name}/{write}"
            for name in self._tables
            for write in Folder(self.spark, f"{self.root}/{name}").names()
        }
        return [f"{self.root}/{write}" for write in sorted(writes - self.used_writes())]

    def _merge_latest_writes(self, name: str) -> None:
        """Compact recent writes, stopping at one larger than all newer ones combined to limit write amplification."""
        table = self._tables[name]
        folder = Folder(self.spark, f"{self.root}/{name}")
        sizes = [folder.size(write) for write in table.folders]
        start = len(sizes) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted = _get_latest_records(
            self._numbered_writes(name, table.folders[start:]), table.key
        )
        table.folders[start:] = self._write(
            name, compacted.sortWithinPartitions(*table.key), None
        )[1]

    def _numbered_writes(self, name: str, folders: Sequence[str]) -> DataFrame:
        writes = (
            self._open(name, [folder]).withColumn("_write", lit(i))
            for i, folder in enumerate(folders)
        )
        return reduce(DataFrame.unionByName, writes)

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None
    ) -> tuple[_TableMetadata, list[str]]:
        write_dir = f"write=w{uuid4().hex}"
        path = f"{self.root}/{name}/{write_dir}"
        if partition_by:
            # Rebalance so small partitions produce a single file and large ones are split across tasks.
            rows.hint("rebalance", partition_by).write.partitionBy(
                partition_by
            ).parquet(path)
            children = Folder(self.spark, path).names()
            new_folders = [
                f"{write_dir}/{child}"
                for child in children
                if child.startswith(f"{partition_by}=")
            ]
        else:
            rows.write.parquet(path)
            new_folders = [write_dir]
        self.own_writes.add(f"{name}/{write_dir}")
        table = self._tables.setdefault(name, _TableMetadata({}))
        table.schema = rows.schema.toNullable().jsonValue()
        return table, new_folders

    def _open(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name].schema)
        if not folders:
            return create_small_table(self.spark, [], schema)
        base_path = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).to(
            schema
        )

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, stride = 0, 1
        while self._commits.holds(_commit_name(stride)):
            version, stride = stride, stride * 2
        stride = version // 2
        while stride:
            if self._commits.holds(_commit_name(version + stride)):
                version += stride
            stride //= 2
        return version


class RetentionPolicy:
    """Deletes a long-running writer's own superseded directories, never those written by other runs."""

    def __init__(self) -> None:
        self._in_use: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    def after_commit(self, store: TableStore) -> None:
        """Track the writes superseded by this commit and delete those past the retention limit."""
        owned_writes = self._in_use | store.own_writes
        self._in_use = owned_writes & store.used_writes()
        self._superseded.append(owned_writes - self._in_use)
        if len(self._superseded) > KEPT_COMMITS:
            for write in self._superseded.popleft():
                Folder(store.spark, store.root).remove(write)


def publish(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Atomically replace one table in a store and return it. Readers never see a partial update."""
    store = TableStore(rows.sparkSession, root)
    written_df = store.replace(name, rows)
    store.commit()
    return written_df


def _commit_name(version: int) -> str:
    return f"{version:09d}.json"


def _parse_partition_value(folder: str) -> str:
    """Extract the value from ``write=<id>/<column>=<value>``, or return an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def _get_latest_records(writes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the record with the highest ``_write`` for each key. Assumes keys are unique within a write."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(desc("_write")))
    return (
        writes.withColumn("_age", row_number).filter("_age = 1").drop("_write", "_age")
    )
