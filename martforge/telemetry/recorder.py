"""Record step timings and Spark job metrics during a run."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from martforge.functions.units import BYTES_PER_MIB, two_places
from martforge.sources.event_log import logging_events
from martforge.sources.scratch import new_folder
from martforge.sources.tables import SCHEMAS, create_small_table, table_path
from martforge.telemetry import applications, log_records

log = logging.getLogger(__name__)

_SHUFFLE_VOLUMES = ("shuffle_read_mb", "shuffle_write_mb")


@dataclass(frozen=True)
class RunSetting:
    """Run configuration. ``nodes`` is only a label: the actual cluster size is set at submit time."""

    nodes: int = 1
    optimized: bool = False
    multiply: int = 1

    @property
    def experiment(self) -> str:
        """The experiment label used in the report. Runs that differ only in ``multiply`` share a label."""
        return f"{self.nodes}Node_Opt-{self.optimized}"


class _Span(NamedTuple):
    step: str
    start_ms: int
    end_ms: int


class RunRecorder:
    """Times the steps of one run and reads its job metrics from an event log in the scratch directory."""

    def __init__(self, spark: SparkSession, config: RunSetting) -> None:
        self.spark = spark
        self.setting = config
        self.run_id = f"run-{uuid4().hex}"
        self._started_at = datetime.now(UTC)
        self._clock_at_start = time.monotonic()
        self._spans: list[_Span] = []
        self._log_folder = new_folder(spark, "event-log")
        self._heap_mib = 0.0

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Log the application's jobs while the block runs. The block still runs if event logging fails to start."""
        with ExitStack() as stack:
            try:
                stack.enter_context(logging_events(self.spark, self._log_folder))
            except (PySparkException, Py4JError) as error:
                log.warning("could not start an event log: %s", error)
            yield

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Time a block as one step. Spark evaluates lazily, so the block must trigger an action."""
        log.info("%s: step %s", self.setting.experiment, name)
        start_ms = self._now_ms()
        yield
        self._spans.append(_Span(name, start_ms, self._now_ms()))
        runtime = self.spark._jvm.java.lang.Runtime.getRuntime()
        self._heap_mib = (runtime.totalMemory() - runtime.freeMemory()) / BYTES_PER_MIB

    def report(self) -> DataFrame:
        """Return the run report as a single row. Memory is the driver's JVM heap usage after the last step."""
        metrics = self._totals()
        timings = {
            span.step: _ms_to_seconds(span.end_ms - span.start_ms)
            for span in self._spans
        }
        wall_time = _ms_to_seconds(self._spans[-1].end_ms - self._spans[0].start_ms)
        summary = "%s took %.2f s: %d jobs, %d stages of which %d completed, %.2f MiB shuffled in and %.2f out"
        log.info(summary, self.setting.experiment, wall_time, *metrics)
        report = (
            self.run_id,
            self.setting.experiment,
            wall_time,
            round(self._heap_mib, 2),
            metrics,
            timings,
        )
        return create_small_table(self.spark, [report], SCHEMAS["run_history"])

    def overview(self) -> DataFrame:
        """List completed stages with their task counts and MiB, followed by successful jobs with their stages."""

        def tag_with_kind(kind: str, df: DataFrame) -> DataFrame:
            df = df.withColumnsRenamed({f"{kind}_id": "id", f"{kind}_name": "name"})
            return df.select(lit(kind).alias("kind"), "*")

        stages, jobs = self._records
        stages = tag_with_kind("stage", applications.completed_stages(stages))
        jobs = tag_with_kind("job", applications.succeeded_jobs(jobs))
        return (
            stages.unionByName(jobs, allowMissingColumns=True)
            .drop("app_id")
            .orderBy(desc("kind"), "id")
        )

    def register(self, data_dir: str) -> None:
        """Append the run to the ``step_spans`` and ``mart_runs`` tables for cross-run analysis."""
        config = self.setting
        started_at = self._started_at.replace(tzinfo=None)
        app_id = self.spark.sparkContext.applicationId
        run = (
            self.run_id,
            app_id,
            started_at,
            config.nodes,
            config.optimized,
            config.multiply,
            self._heap_mib,
        )
        spans = [
            (self.run_id, seq, *span) for seq, span in enumerate(self._spans, start=1)
        ]
        for name, rows in (("step_spans", spans), ("mart_runs", [run])):
            df = create_small_table(self.spark, rows, SCHEMAS[name])
            df.coalesce(1).write.mode("append").parquet(table_path(data_dir, name))

    def _totals(self) -> tuple[int, int, int, float, float]:
        metric_cols = [
            "total_jobs",
            "total_stages",
            "completed_stages",
            *map(two_places, _SHUFFLE_VOLUMES),
        ]
        try:
            return tuple(
                log_records.log_totals(self.spark, self._log_folder)
                .select(metric_cols)
                .first()
            )
        except (PySparkException, Py4JError) as error:
            log.warning(
                "could not read the event log, so jobs, stages and shuffle are reported as 0: %s",
                error,
            )
            return 0, 0, 0, 0.0, 0.0

    @cached_property
    def _records(self) -> tuple[DataFrame, DataFrame]:
        """Stage and job records from the event log. Both are empty if the log cannot be read."""
        try:
            events = log_records.read_events(self.spark, self._log_folder)
        except (PySparkException, Py4JError) as error:
            log.warning(
                "could not read the event log, so no stage or job is listed: %s", error
            )
            return tuple(
                create_small_table(self.spark, [], SCHEMAS[name])
                for name in ("stage_records", "job_records")
            )
        records = log_records.extract_stage_attempts(
            events
        ), log_records.extract_started_jobs(events)
        return tuple(
            df.withColumn("app_id", lit(self.spark.sparkContext.applicationId))
            for df in records
        )

    def _now_ms(self) -> int:
        """Return monotonic epoch milliseconds, unaffected by system clock adjustments."""
        return int(
            (self._started_at.timestamp() + time.monotonic() - self._clock_at_start)
            * 1000
        )


def _ms_to_seconds(milliseconds: int) -> float:
    return round(milliseconds / 10) / 100
