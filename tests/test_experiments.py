"""Tests for timed experiment runs and their reports."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark import StorageLevel

from martforge.operators.by_user import partition_by_user
from martforge.plans import experiments, queries
from martforge.plans.mart import prepare_mart_input
from martforge.sources.event_log import logging_events
from martforge.statements import load_sql
from martforge.telemetry import applications, log_records, spans
from martforge.telemetry.recorder import RunRecorder, RunSetting
from tests.builders import event, create_events_df
from tests.comparison import fetch_rows


def test_step_row_counts_match_sql_and_durations_fit_within_run_time(
    spark, awkward_dir
):
    baseline_counts = dict(
        fetch_rows(awkward_dir, load_sql("plans", "step_row_counts"))
    )
    baseline_counts[spans.FINAL_AGGREGATION] = baseline_counts[spans.WINDOW_RANKING]
    optimized_counts = {
        **baseline_counts,
        spans.OPTIMIZATION_OVERHEAD: baseline_counts[spans.LOAD_DATA],
    }

    steps_by_experiment = defaultdict(list)
    for step in queries.measured_mart_run(spark, awkward_dir).collect():
        steps_by_experiment[step.experiment].append(step)
    counts = {
        label: {step.step: step.row_count for step in steps}
        for label, steps in steps_by_experiment.items()
    }
    assert counts == {
        "1Node_Opt-False": baseline_counts,
        "1Node_Opt-True": optimized_counts,
    }
    for steps in steps_by_experiment.values():
        assert all(step.seconds > 0 for step in steps)
        assert sum(step.seconds for step in steps) <= steps[0].execution_time_sec + 0.05


def test_run_appends_one_nested_report_with_shuffle_metrics(spark, tmp_path):
    events_df = create_events_df(
        spark, [event()] * 17 + [event(user_id, user_id) for user_id in range(2, 5000)]
    )
    config = RunSetting(nodes=3, optimized=True, multiply=3)
    run = experiments.run_measured(
        spark,
        lambda: events_df,
        config,
        str(tmp_path / "mart"),
        str(tmp_path / "history"),
    )
    assert run.mart.first().whale_interactions == 51

    (line,) = [
        line
        for file in tmp_path.glob("history/*/part-*")
        for line in file.read_text().splitlines()
    ]
    report = json.loads(line)
    metrics = report["spark_api_metrics"]
    assert report["experiment"] == "3Node_Opt-True"
    assert tuple(report["stages_timing"]) == spans.STANDARD_STEPS
    assert report["memory_used_mb"] > 0
    assert (
        len(spans.STANDARD_STEPS)
        <= metrics["jobs_count"]
        <= metrics["stages_completed"]
        <= metrics["stages_count"]
    )
    assert metrics["shuffle_read_mb"] >= metrics["shuffle_write_mb"] > 0


def test_optimized_run_scans_source_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    events_df = create_events_df(spark, [event()] * 60 + [event(2), event(None)])
    events_df = events_df.mapInArrow(count_rows, events_df.schema)
    config = RunSetting(optimized=True)
    run = experiments.run_measured(
        spark,
        lambda: events_df,
        config,
        str(tmp_path / "mart"),
        str(tmp_path / "history"),
    )
    assert list(run.row_counts.values()) == [61, 61, 1, 2, 1, 1, 1]
    assert rows_read.value == 62
    assert prepare_mart_input(events_df).storageLevel == StorageLevel.NONE


@pytest.mark.parametrize(
    ("rows", "counts"),
    [
        ([], [0, 0, 0, 0, 0, 0, 0]),
        (
            [
                event(None),
                event(product=None),
                event(category=None),
                event(price=float("nan")),
            ],
            [0, 0, 0, 0, 0, 0, 0],
        ),
        ([event(), event(), event(2), event(price=None)], [3, 3, 1, 2, 0, 0, 0]),
    ],
)
def test_run_with_empty_mart_reports_row_counts_for_every_step(
    spark, tmp_path, rows, counts
):
    events_df = create_events_df(spark, rows)
    config = RunSetting(optimized=True)
    run = experiments.run_measured(
        spark,
        lambda: events_df,
        config,
        str(tmp_path / "mart"),
        str(tmp_path / "history"),
    )
    assert run.row_counts == dict(zip(spans.STANDARD_STEPS, counts, strict=True))


def test_precomputed_row_count_yields_same_hot_users(spark):
    events_df = create_events_df(
        spark, [event(1)] * 3000 + [event(2)] * 1100 + [event(None)] * 400
    )
    for row_count in (None, 4500):
        partitioned = partition_by_user(events_df, slices=4, size=row_count)
        assert (partitioned.size, partitioned.hot_sizes) == (4500, {1: 3000})


def test_log_totals_match_aggregated_stage_and_job_records(spark, tmp_path):
    with logging_events(spark, str(tmp_path)):
        spark.range(0, 100_000, 1, 3).repartition(5).distinct().count()
    totals_df = log_records.log_totals(spark, str(tmp_path))
    events = log_records.read_events(spark, str(tmp_path))
    expected_df = applications.app_totals(
        log_records.stage_records(events), log_records.job_records(events)
    )
    actual = totals_df.first()
    assert actual == expected_df.select(totals_df.columns).first()
    assert actual.total_stages > actual.completed_stages > 0


def test_report_has_zero_metrics_when_event_log_is_missing(spark, caplog):
    recorder = RunRecorder(spark, RunSetting())
    with recorder.step("count"):
        spark.range(10).count()
    assert recorder.report().first().spark_api_metrics == (0, 0, 0, 0.0, 0.0)
    assert "could not read the event log" in caplog.text


def test_overview_lists_only_recorded_stages_and_jobs(spark):
    recorder = RunRecorder(spark, RunSetting())
    spark.range(10).count()
    with recorder.recording():
        spark.range(0, 100_000, 1, 3).repartition(5).write.format("noop").mode(
            "append"
        ).save()
    spark.range(10).count()
    map_stage, reduce_stage, *jobs = recorder.overview().collect()
    assert [(stage.kind, stage.tasks) for stage in (map_stage, reduce_stage)] == [
        ("stage", 3),
        ("stage", 5),
    ]
    assert map_stage.write_mb == reduce_stage.read_mb > 0.1
    assert [job.kind for job in jobs] == ["job", "job"]
    assert jobs[0].linked_stages == f"[{map_stage.id}]"


def test_live_run_overview_includes_stages_and_jobs(spark, small_dir):
    records = queries.live_run_overview(spark, small_dir).collect()
    assert {record.kind for record in records} == {"stage", "job"}
    assert sum(record.write_mb or 0 for record in records) > 0
