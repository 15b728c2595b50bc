"""End-to-end CLI tests, from input files to printed output."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import martforge
from martforge.cli import main, get_named_queries
from martforge.plans.mart import read_mart
from martforge.sources.csv_exports import HEADER
from martforge.sources.history import read_history
from martforge.streaming.totals import read_app_totals
from martforge.streaming.visits import read_visits
from martforge.telemetry import queries as telemetry
from martforge.telemetry import spans
from tests.builders import event, create_events_df


@pytest.fixture
def exports(tmp_path) -> str:
    lines = [
        f"2024-03-04 08:30:34 UTC,view,{i % 3},10,,,{i}.5,{i % 500},s"
        for i in range(30_000)
    ]
    (tmp_path / "events.csv").write_text("\n".join([HEADER, *lines]))
    return str(tmp_path / "events.csv")


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("source", ["exports", "csv", "landed"])
def test_mart_builds_from_each_source_format(spark, exports, tmp_path, capsys, source):
    if source == "landed":
        main(["land", exports, str(tmp_path / "landed")])
        exports = str(tmp_path / "landed")
    main(
        [
            "mart",
            exports,
            str(tmp_path / "mart"),
            "--format",
            source,
            "--multiply",
            "2",
            "--threshold",
            "100",
        ]
    )
    assert [
        row.whale_interactions
        for row in read_mart(spark, str(tmp_path / "mart")).collect()
    ] == [20_000] * 3
    assert "whale_interactions" in capsys.readouterr().out


def test_exports_are_validated_directly_and_from_archive(
    spark, tmp_path, caplog, capsys
):
    # The truncated line is synthetic.
    (tmp_path / "a.csv").write_text(f"{HEADER}\ncut,off\n")
    main(["check", str(tmp_path / "a.csv"), str(tmp_path / "quarantine")])
    assert "file_name=a.csv, reason=field_count, lines=1" in caplog.text
    main(["archive", str(tmp_path / "a.csv"), str(tmp_path / "tables")])
    main(["query", "csv_rejects", str(tmp_path / "tables")])
    assert "|cut,off |field_count|" in capsys.readouterr().out


def test_app_totals_are_aggregated_in_batch_and_streaming_modes(
    spark, tmp_path, capsys
):
    (tmp_path / "dumps" / "app_id=a").mkdir(parents=True)
    (tmp_path / "dumps" / "app_id=a" / "stages.json").write_text("[{}]")
    main(["app-stats", str(tmp_path / "dumps")])
    assert "jobs_unreadable" in capsys.readouterr().out

    for table in ("stage_records", "job_records"):
        spark.sql("SELECT 'a' AS app_id").write.parquet(
            str(tmp_path / "inbox" / table / "first")
        )
    main(["stream", "app-totals", str(tmp_path / "inbox"), str(tmp_path / "totals")])
    assert read_app_totals(spark, str(tmp_path / "totals")).collect() == [
        ("a", 1, 0, 0.0, 0.0, 1, 0)
    ]


def test_refresh_and_stream_are_idempotent(spark, tmp_path, capsys):
    delivery_dir = str(tmp_path / "inbox" / "monday")
    create_events_df(spark, [event(), event(2)]).write.parquet(delivery_dir)
    for _ in range(2):
        main(["refresh", "catalog", delivery_dir, str(tmp_path / "catalog")])
        main(["stream", "visits", str(tmp_path / "inbox"), str(tmp_path / "visits")])
    assert capsys.readouterr().out.splitlines() == [
        "applied 1 of 1 deliveries",
        "applied 0 of 1 deliveries",
    ]
    assert read_visits(spark, str(tmp_path / "visits")).count() == 2


def test_imported_reports_appear_in_timings(spark, tmp_path, capsys):
    (tmp_path / "old.json").write_text(
        json.dumps([{"experiment": "3Node_Opt-True", "stages_timing": {"load": 9.52}}])
    )
    main(
        [
            "import-reports",
            str(tmp_path / "old.json"),
            str(tmp_path / "history"),
            "--strict",
        ]
    )
    main(["timings", str(tmp_path / "history")])
    assert "|3Node_Opt-True|9.52|" in capsys.readouterr().out
    main(["heatmap", str(tmp_path / "old.json")])
    assert "|9.5  |true  |" in capsys.readouterr().out


def test_timed_runs_appear_in_heatmap(spark, exports, tmp_path, caplog):
    history_dir = str(tmp_path / "history")
    for flags in (["--nodes", "3"], ["--optimized"]):
        main(
            ["mart", exports, str(tmp_path / "mart"), "--history", history_dir, *flags]
        )
    main(["heatmap", history_dir, "--output", str(tmp_path / "cells")])
    heatmap_df = spark.read.parquet(str(tmp_path / "cells"))
    assert dict(heatmap_df.groupBy("experiment").count().collect()) == {
        "3Node_Opt-False": 7,
        "1Node_Opt-True": 7,
    }
    assert "corrupt" not in caplog.text
    assert "kind=stage" in caplog.text and "kind=job" in caplog.text


@pytest.mark.parametrize("flags", [["--nodes", "3"], ["--telemetry", "tables"]])
def test_timed_run_flags_require_history(capsys, flags):
    with pytest.raises(SystemExit):
        main(["mart", "in", "out", *flags])
    assert "need --history" in capsys.readouterr().err


def test_named_query_writes_parquet_output(spark, small_dir, tmp_path):
    main(["query", "mart_preview", small_dir, "--output", str(tmp_path / "preview")])
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 10


def test_subprocess_run_populates_telemetry_tables(spark, exports, tmp_path):
    log_dir = tmp_path / "logs"
    tables_dir = str(tmp_path / "tables")
    history_dir = str(tmp_path / "history")
    log_dir.mkdir()
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": log_dir,
        "spark.checkpoint.dir": tmp_path / "checkpoints",
    }
    conf_args = " ".join(f"--conf {key}={value}" for key, value in spark_conf.items())
    environment = {
        **os.environ,
        "PYSPARK_SUBMIT_ARGS": f"--master local[2] {conf_args} pyspark-shell",
        "PYTHONPATH": str(Path(martforge.__file__).parents[1]),
    }
    command = [
        sys.executable,
        "-m",
        "martforge",
        "--log-file",
        "run.log",
        "mart",
        exports,
        "mart",
        "--optimized",
    ]
    command += ["--history", history_dir, "--telemetry", tables_dir]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
    assert "1Node_Opt-True took" in (tmp_path / "run.log").read_text()

    main(["import-event-logs", str(log_dir), tables_dir])
    metrics = read_history(spark, history_dir).first().spark_api_metrics
    costs_by_step = {
        row.step: row
        for row in telemetry.step_shuffle_cost(spark, tables_dir).collect()
    }
    assert telemetry.telemetry_gaps(spark, tables_dir).isEmpty()
    assert costs_by_step[spans.OPTIMIZATION_OVERHEAD].write_mb > 0.1
    standard_step_costs = [costs_by_step[step] for step in spans.STANDARD_STEPS]
    assert sum(cost.write_mb for cost in standard_step_costs) == pytest.approx(
        metrics.shuffle_write_mb, abs=0.01
    )
    assert sum(cost.stages for cost in standard_step_costs) == metrics.stages_completed
