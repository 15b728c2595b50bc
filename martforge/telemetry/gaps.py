"""Consistency checks across runs, spans, stages and jobs, so missing data is not mistaken for a measured zero."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    lit,
    when,
)

from martforge.operators.joins import salted_join
from martforge.sources.scratch import materialize
from martforge.telemetry.spans import compute_run_times


def find_telemetry_gaps(
    runs: DataFrame, spans: DataFrame, stages: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return one row per ``issue`` and ``subject``, or no rows if all checks pass.

    Issues for registered runs: ``no_app``, ``shared_app``, ``no_spans``, ``open_span``, ``no_stages`` and
    ``no_jobs``. Issues for ids that match no registered run: ``unknown_run`` and ``unknown_app``.
    """
    app_runs = runs.filter(col("app_id").isNotNull()).select("run_id", "app_id")
    tables = {"runs": app_runs, "stages": stages, "jobs": jobs}
    app_refs = reduce(
        DataFrame.union,
        (df.select("app_id", lit(name).alias("table")) for name, df in tables.items()),
    )
    app_counts = app_refs.groupBy("app_id").agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )
    app_counts = materialize(app_counts, "app-mentions")

    is_registered = col("registered").isNotNull()
    span_issues = _find_issues(
        runs.withColumn("registered", lit(True)).join(
            compute_run_times(spans), "run_id", "full"
        ),
        "run_id",
        no_app=is_registered & col("app_id").isNull(),
        no_spans=col("finished").isNull(),
        open_span=is_registered & ~col("finished"),
        unknown_run=~is_registered,
    )
    record_issues = _find_issues(
        salted_join(app_runs, app_counts, ["app_id"], weight="runs"),
        "run_id",
        shared_app=col("runs") > 1,
        no_stages=col("stages") == 0,
        no_jobs=col("jobs") == 0,
    )
    return span_issues.union(record_issues).union(
        _find_issues(app_counts, "app_id", unknown_app=col("runs") == 0)
    )


def _find_issues(df: DataFrame, subject_col: str, **checks: Column) -> DataFrame:
    issues = array_compact(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    return df.select(explode(issues).alias("issue"), col(subject_col).alias("subject"))
