"""Benchmark runs of the mart job with per-step timings."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, explode, lit

from martforge.operators import mart as steps
from martforge.operators.by_user import cached, kept_by_user
from martforge.operators.mart import HEAVY_THRESHOLD, TOP_RANKS
from martforge.operators.prepare import replicate
from martforge.plans.mart import MART_TABLE, prepare_mart_input
from martforge.sources.history import append_reports
from martforge.sources.scratch import materialize_with_metrics, scratch_scope
from martforge.sources.store import publish
from martforge.sources.tables import create_small_table
from martforge.telemetry import spans
from martforge.telemetry.recorder import RunRecorder, RunSetting


@dataclass(frozen=True)
class MeasuredRunResult:
    """Result of a timed run: the mart, the stored report, per-step row counts and the recorder."""

    mart: DataFrame
    report: DataFrame
    row_counts: Mapping[str, int]
    recorder: RunRecorder

    def steps(self) -> DataFrame:
        """Return one row per step with its ``row_count`` and the timings from the report."""
        counts = create_small_table(
            self.report.sparkSession,
            self.row_counts.items(),
            "step string, row_count bigint",
        )
        timings = self.report.select(
            "*", explode("stages_timing").alias("step", "seconds")
        )
        return timings.join(counts, "step").select(
            "experiment", "step", "row_count", "seconds", "execution_time_sec"
        )


def run_measured(
    spark: SparkSession,
    load: Callable[[], DataFrame],
    config: RunSetting,
    output: str,
    history: str,
    *,
    threshold: int = HEAVY_THRESHOLD,
    top: int = TOP_RANKS,
    telemetry: str | None = None,
) -> MeasuredRunResult:
    """Build the mart from the events ``load`` returns, publish it to ``output`` and append a report to ``history``.

    Each step materializes its full result for the next to read, so its timing reflects only its own work:
    nothing is optimized away by a count-only action, and nothing is recomputed later.
    If ``telemetry`` is set, the run and its spans are also added to the tables in that directory.
    """
    recorder = RunRecorder(spark, config)
    row_counts: dict[str, int] = {}

    def run_step(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with recorder.step(name):
            result, metrics = materialize_with_metrics(build(), "step")
        row_counts[name] = metrics["rows"]
        return result

    with recorder.recording(), scratch_scope(
        spark
    ), ExitStack() as cleanup, ExitStack() as source_cache_scope:
        with recorder.step(spans.LOAD_DATA):
            events = replicate(prepare_mart_input(load()), config.multiply)
            if config.optimized:
                # The count populates the cache used to partition events by user, so the source is read only once.
                source_cache_scope.enter_context(cached(events))
            row_counts[spans.LOAD_DATA] = events.count()
        if config.optimized:
            with recorder.step(spans.OPTIMIZATION_OVERHEAD):
                events_by_user = cleanup.enter_context(
                    kept_by_user(events, size=row_counts[spans.LOAD_DATA])
                )
                source_cache_scope.close()
                row_counts[spans.OPTIMIZATION_OVERHEAD] = events_by_user.size
            stats = run_step(
                spans.CATEGORY_BASELINE,
                lambda: steps.category_stats(events_by_user.rows),
            )
            run_step(
                spans.USER_PROFILING,
                lambda: events_by_user.per_user(steps.user_profiles),
            )
            demand = run_step(
                spans.WHALE_PRODUCTS,
                lambda: steps.product_demand(events_by_user.heavy_activity(threshold)),
            )
        else:
            stats = run_step(
                spans.CATEGORY_BASELINE, lambda: steps.category_stats(events)
            )
            cohort = steps.heavy_users(
                run_step(spans.USER_PROFILING, lambda: steps.user_profiles(events)),
                threshold,
            )
            demand = run_step(
                spans.WHALE_PRODUCTS,
                lambda: steps.product_demand(steps.cohort_activity(events, cohort)),
            )
        top_products = run_step(
            spans.WINDOW_RANKING, lambda: steps.top_products(demand, top)
        )
        with recorder.step(spans.FINAL_AGGREGATION):
            observation = Observation()
            mart_rows = steps.attach_category_stats(top_products, stats).observe(
                observation, count("*").alias("rows")
            )
            mart = publish(mart_rows, output, MART_TABLE)
            row_counts[spans.FINAL_AGGREGATION] = observation.get["rows"]
    report = append_reports(recorder.report(), history)
    if telemetry:
        recorder.register(telemetry)
    return MeasuredRunResult(steps.sort_mart(mart), report, row_counts, recorder)


def count_rows(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each named result as a single lazy query."""
    row_counts = (
        df.agg(count("*").alias("row_count")).select(
            lit(name).alias("step"), "row_count"
        )
        for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, row_counts)
