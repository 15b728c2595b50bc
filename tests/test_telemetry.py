"""Tests for telemetry file I/O, ordering and edge cases that SQL comparisons miss. Corrupt inputs are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from martforge.sources import findings, history, monitor
from martforge.sources.tables import read_table, create_small_table
from martforge.telemetry import queries, timings
from martforge.telemetry.applications import summarize_dumps
from tests.comparison import collect_rows


def create_reports_df(spark, *step_timings):
    rows = [
        (f"run-{index}", "same label", 1.0, 1.0, None, steps)
        for index, steps in enumerate(step_timings)
    ]
    return create_small_table(spark, rows, history.REPORT_SCHEMA)


def write_files(folder: Path, contents_by_path: dict[str, str]) -> str:
    for relative_path, content in contents_by_path.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_text(content)
    return str(folder)


@pytest.mark.parametrize("query", [queries.completed_stages, queries.succeeded_jobs])
def test_listings_sort_null_id_as_zero(spark, awkward_dir, query):
    sort_keys = [
        (app_id, record_id or 0)
        for app_id, record_id, *_ in collect_rows(query(spark, awkward_dir))
    ]
    assert sort_keys == sorted(sort_keys)


def test_step_names_are_sorted_by_code_point(spark, awkward_dir):
    names = [row.step for row in queries.step_names(spark, awkward_dir).collect()]
    assert names == sorted(names)


def test_dump_summary_handles_missing_and_corrupt_files(spark, tmp_path, caplog):
    stages_json = json.dumps(
        [{"status": "COMPLETE", "shuffleReadBytes": 2**19}], indent=2
    )
    path = write_files(
        tmp_path,
        {
            "app_id=001/stages.json": stages_json,
            "app_id=001/jobs.json": '[{"status": "SUCCEEDED"}]',
            "app_id=002/stages.json": stages_json,
            "app_id=003/stages.json": stages_json[:-1],
            "app_id=003/jobs.json": "[{}]",
        },
    )
    assert sorted(collect_rows(summarize_dumps(monitor.read_dumps(spark, path)))) == [
        ("001", 1, 1, 0.5, 0.0, 1, 1, "ok"),
        ("002", 1, 1, 0.5, 0.0, 0, 0, "jobs_unreadable"),
        ("003", 0, 0, 0.0, 0.0, 0, 0, "stages_unreadable"),
    ]
    assert "app_id=002, outcome=jobs_unreadable" in caplog.text


def test_corrupt_history_file_warns_by_default_and_raises_in_strict_mode(
    spark, tmp_path, caplog
):
    payload = (
        '[{"experiment": "a", "stages_timing": {"load": 1, "rank": 3, "load": 2}}, {}]'
    )
    path = write_files(
        tmp_path,
        {
            "a/good.json": payload,
            "b/cut.json": payload[:-3],
            "empty.json": "",
            "plot.png": "x",
        },
    )
    files_df = history.read_history_files(spark, path)
    reports_df = history.decode_reports(files_df).select(
        "run_no", "experiment", "stages_timing"
    )
    assert sorted(collect_rows(reports_df)) == [
        (0, "a", {"load": 2.0, "rank": 3.0}),
        (1, None, None),
    ]
    (warning,) = [
        record.message
        for record in caplog.records
        if "corrupt history" in record.message
    ]
    assert warning.endswith("/b/cut.json")
    with pytest.raises(history.CorruptHistoryError, match="cut.json"):
        history.decode_reports(files_df, strict=True)


@pytest.mark.parametrize("name", ["missing", "."])
def test_missing_or_empty_history_has_no_runs(spark, tmp_path, name):
    reports_df = history.read_reports(spark, str(tmp_path / name), strict=True)
    assert timings.build_heatmap_cells(reports_df, history.FILE_RUN_KEY).isEmpty()
    assert history.read_history(spark, str(tmp_path / name)).isEmpty()


def test_reports_round_trip_through_shared_history(spark, awkward_dir, tmp_path):
    reports_df = read_table(spark, awkward_dir, "run_history")
    history.append_reports(reports_df, str(tmp_path / "new" / "history"))
    stored_df = history.read_history(
        spark, str(tmp_path / "new" / "history"), strict=True
    )
    assert sorted(stored_df.collect()) == sorted(reports_df.collect())


def test_append_preserves_existing_files_and_uncommitted_writes_are_ignored(
    spark, tmp_path, caplog
):
    path = write_files(
        tmp_path,
        {"cut.json": '{"experiment": "1No', "_reports-stopped/part-0.json": "{}"},
    )
    for _ in range(2):
        history.append_reports(create_reports_df(spark, {"load": 1.5}), path)
    assert (tmp_path / "cut.json").read_text() == '{"experiment": "1No'
    assert [
        row.stages_timing for row in history.read_history(spark, path).collect()
    ] == [{"load": 1.5}] * 2
    assert "/cut.json, lines=1" in caplog.text
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        history.read_history(spark, path, strict=True).collect()


def test_timing_matrix_infers_columns_from_step_names(spark):
    matrix_df = timings.build_timing_matrix(
        create_reports_df(spark, {"b.v2": 1.0, "a": None}, {"A": 2.0}, None)
    )
    assert matrix_df.columns == ["run_id", "experiment", "A", "a", "b.v2"]
    assert [row[2:] for row in sorted(collect_rows(matrix_df))] == [
        (0.0, 0.0, 1.0),
        (2.0, 0.0, 0.0),
        (0.0, 0.0, 0.0),
    ]


def test_timing_matrix_supports_thousands_of_step_columns(spark):
    steps = {f"step {index:04}": float(index) for index in range(2500)}
    assert timings.build_timing_matrix(create_reports_df(spark, steps)).first()[
        2:
    ] == tuple(steps.values())


def test_json_integer_arrays_reject_nulls_and_counts_accept_integral_floats(spark):
    jobs_json = '[{"stageIds": [1, null, 2]}, {"stageIds": [1, 2]}]'
    dumps_df = create_small_table(
        spark, [("app", jobs_json)], "app_id string, jobs_json string"
    )
    assert sorted(
        collect_rows(monitor.decode_jobs(dumps_df).select("record_no", "stage_ids"))
    ) == [(0, None), (1, [1, 2])]
    payload = '[{"spark_api_metrics": {"jobs_count": 3.0, "stages_count": 3.5, "stages_completed": "3"}}]'
    reports_df = history.decode_reports(
        create_small_table(
            spark, [("a.json", payload)], "file_path string, file_text string"
        )
    )
    assert reports_df.first().spark_api_metrics[:3] == (3, None, None)


@pytest.mark.parametrize(
    ("step_timings", "hot"),
    [
        ([{"a": 8.0, "b": 4.0}, {"b": 4.01}], [4.01, 8.0]),
        ([{"a": -2.0}, {}], []),
        ([{"a": 0.0}], []),
    ],
)
def test_hot_cells_are_strictly_above_half_of_max_duration(spark, step_timings, hot):
    cells = timings.build_heatmap_cells(
        create_reports_df(spark, *step_timings)
    ).collect()
    assert sorted(cell.seconds for cell in cells if cell.is_hot) == hot


@pytest.mark.parametrize("corrupt", [1, 120])
def test_all_findings_are_written_to_sidecar_folder(spark, tmp_path, corrupt):
    files_df = create_small_table(
        spark,
        [(f"{n}.json", "[{") for n in range(corrupt)],
        "file_path string, file_text string",
    )
    with findings.findings_beside(str(tmp_path / "out")), pytest.raises(
        history.CorruptHistoryError
    ) as exc_info:
        history.decode_reports(files_df, strict=True)
    (folder,) = (tmp_path / "out.findings").iterdir()
    assert str(exc_info.value).endswith(str(folder))
    assert spark.read.json(str(folder)).count() == corrupt
