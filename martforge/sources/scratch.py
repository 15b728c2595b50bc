"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives the planner accurate size
statistics. Each application keeps all its scratch data in one directory named after its ID.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from martforge.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martforge-"))
    # No retention job covers this temporary directory, so delete its scratch data on exit.
    atexit.register(
        shutil.rmtree,
        application_folder(spark).removeprefix("file:"),
        ignore_errors=True,
    )
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this application's root scratch directory."""
    return f"{shared_root(spark)}/martforge-{spark.sparkContext.applicationId}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path, under the active :func:`scratch_scope` if there is one."""
    return f"{_scope.get() or application_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the block and delete it on exit.

    Intended for work that writes its results to tables. Lazy results built inside cannot be read after exit.
    """
    parent = Folder(spark, application_folder(spark))
    name = f"scope-{uuid4().hex}"
    token = _scope.set(f"{parent.path}/{name}")
    try:
        yield
    finally:
        _scope.reset(token)
        parent.remove(name)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame backed by the written files."""
    return _write_and_read_back(rows, new_folder(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect the row count (``rows``) and ``metrics`` in the same pass."""
    return _write_with_metrics(rows, new_folder(rows.sparkSession, label), metrics)


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = Folder(spark, new_folder(spark, label))
        self._saved = 0

    def save(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the next checkpoint and collect its metrics. The previous one is deleted and becomes unreadable."""
        state = _write_with_metrics(rows, f"{self._folder.path}/{self._saved}", metrics)
        if self._saved:
            self._folder.remove(str(self._saved - 1))
        self._saved += 1
        return state


def _write_with_metrics(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_columns = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return (
        _write_and_read_back(rows.observe(observation, *metric_columns), path),
        observation.get,
    )


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
