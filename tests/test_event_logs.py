"""Tests for event log queries against pure-Python reference implementations. The corrupt logs are synthetic."""

from __future__ import annotations

import json
import statistics
from collections import Counter, defaultdict
from contextlib import suppress
from itertools import pairwise
from random import Random

import pytest

from martforge.sources import event_log
from martforge.sources.tables import read_table
from martforge.telemetry import queries, tasks
from tests.awkward_tables import write_tables
from tests.comparison import fetch_rows, collect_rows

MIB = 1024**2
SHUFFLE_READ_PATHS = [
    ("Shuffle Read Metrics", "Remote Bytes Read"),
    ("Shuffle Read Metrics", "Local Bytes Read"),
]
BYTE_METRIC_PATHS = [
    [("Input Metrics", "Bytes Read")],
    SHUFFLE_READ_PATHS,
    [("Shuffle Write Metrics", "Shuffle Bytes Written")],
]


def generate_log_line(rng: Random) -> str:
    def fuzz_int(upper_bound: int):
        return (
            rng.randrange(upper_bound)
            if rng.random() < 0.9
            else rng.choice([None, "1", 1.0, True, [1]])
        )

    def drop_random_fields(fields: dict) -> dict:
        return {key: value for key, value in fields.items() if rng.random() < 0.93}

    def generate_stage_info() -> dict:
        numeric_fields = {
            "Stage ID": fuzz_int(12),
            "Stage Attempt ID": fuzz_int(2),
            "Submission Time": fuzz_int(99),
        }
        string_fields = {
            "Stage Name": rng.choice([None, 'a "é"', "b"]),
            "Failure Reason": rng.choice([None, None, "lost"]),
        }
        return drop_random_fields(numeric_fields | string_fields)

    executor = {"Executor ID": rng.choice(["1", "01", "2", None])}
    metrics = defaultdict(dict, {"Executor Run Time": fuzz_int(9)})
    for group, name in sum(BYTE_METRIC_PATHS, []):
        metrics[group][name] = fuzz_int(3)
    block = {
        "Block ID": rng.choice(["rdd_1", "rdd_2", "other"]),
        "Memory Size": fuzz_int(9),
        "Disk Size": fuzz_int(2),
    }
    task = {
        "Task Info": drop_random_fields(
            {**executor, "Launch Time": fuzz_int(900), "Finish Time": fuzz_int(300)}
        )
    }
    task |= {
        "Task End Reason": {"Reason": rng.choice(["Success", "Success", "Killed"])},
        "Task Metrics": metrics,
    }
    fields_by_type = {
        "ApplicationStart": {"App ID": rng.choice(["a", "b"])},
        "ExecutorAdded": {**executor, "Executor Info": {"Total Cores": fuzz_int(4)}},
        "ExecutorRemoved": executor,
        "JobStart": {
            "Job ID": fuzz_int(9),
            "Stage Infos": [generate_stage_info(), 7, generate_stage_info()],
            "Stage IDs": [fuzz_int(4), 1],
        },
        "JobEnd": {
            "Job ID": fuzz_int(9),
            "Job Result": {"Result": rng.choice(["JobSucceeded", "JobFailed"])},
        },
        "StageSubmitted": {"Stage Info": generate_stage_info()},
        "StageCompleted": {"Stage Info": generate_stage_info()},
        "BlockUpdated": {
            "Block Updated Info": drop_random_fields(
                {"Block Manager ID": executor, **block}
            )
        },
        "TaskEnd": {"Stage ID": fuzz_int(4), "Stage Attempt ID": fuzz_int(2), **task},
    }
    (event_type,) = rng.choices(list(fields_by_type), [1, 1, 1, 2, 1, 1, 1, 5, 9])
    timestamps = (
        {"Submission Time": fuzz_int(9), "Completion Time": fuzz_int(9)}
        if event_type.startswith("Job")
        else {}
    )
    line = json.dumps(
        drop_random_fields(
            {
                **fields_by_type[event_type],
                **timestamps,
                "Event": f"SparkListener{event_type}",
            }
        )
    )
    return (
        line
        if rng.random() < 0.9
        else rng.choice(["", line[:-1], f"{line} x", f"[{line}]", f"{line},{line}"])
    )


@pytest.fixture(scope="module")
def damaged_dir(spark, tmp_path_factory) -> str:
    rng = Random(0)
    lines = [generate_log_line(rng) for _ in range(400)]
    log_sizes = {-1: 400, 2: 80, 3: 30, 4: 5}
    rows = [
        (log_id, line_no, rng.choice(lines))
        for log_id, size in log_sizes.items()
        for line_no in range(1, size)
    ] + [(5, 1, "")]
    return write_tables(
        tmp_path_factory.mktemp("logs"), {"event_logs": rng.sample(rows, len(rows))}
    )


def get_nested_value(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def integer(value, *path) -> int | None:
    return (
        field_value
        if type(field_value := get_nested_value(value, *path)) is int
        else None
    )


def sum_byte_metrics(task_ends: list[dict]) -> list[int]:
    return [
        sum(
            integer(event, "Task Metrics", *path) or 0
            for event in task_ends
            for path in paths
        )
        for paths in BYTE_METRIC_PATHS
    ]


def succeeded(end: dict) -> bool:
    return get_nested_value(end, "Task End Reason", "Reason") == "Success"


def parse_events(lines, *event_types: str) -> list[dict]:
    events = []
    for line in lines:
        with suppress(json.JSONDecodeError):
            event = json.loads(line)
            events += [
                {**event, "kind": event_type}
                for event_type in event_types
                if get_nested_value(event, "Event") == f"SparkListener{event_type}"
            ]
    return events


def get_app_id(lines) -> str | None:
    return next(
        (
            get_nested_value(event, "App ID")
            for event in parse_events(lines, "ApplicationStart")
        ),
        None,
    )


def stages(lines):
    ended_job_ids = {
        integer(event, "Job ID") for event in parse_events(lines, "JobEnd")
    } - {None}
    stage_updates = defaultdict(list)
    task_ends = defaultdict(list)
    app_id = get_app_id(lines)
    for task_end in parse_events(lines, "TaskEnd"):
        task_ends[
            integer(task_end, "Stage ID"), integer(task_end, "Stage Attempt ID")
        ].append(task_end)
    for event in parse_events(lines, "JobStart", "StageSubmitted", "StageCompleted"):
        for info in (
            event.get("Stage Infos", [])
            if event["kind"] == "JobStart"
            else [event.get("Stage Info")]
        ):
            status = {
                "StageCompleted": (
                    "COMPLETE"
                    if get_nested_value(info, "Failure Reason") is None
                    else "FAILED"
                ),
                "StageSubmitted": "ACTIVE",
                "JobStart": (
                    "SKIPPED"
                    if integer(event, "Job ID") in ended_job_ids
                    else "PENDING"
                ),
            }[event["kind"]]
            update = (
                status,
                get_nested_value(info, "Stage Name"),
                integer(info, "Submission Time"),
            )
            stage_updates[
                integer(info, "Stage ID"), integer(info, "Stage Attempt ID")
            ].append(update)
    for key in (key for key in stage_updates if None not in key):
        statuses, *other_fields = zip(*stage_updates[key], strict=True)
        name, submission_time = (
            next((value for value in values if value is not None), None)
            for values in other_fields
        )
        status = min(
            statuses, key=["FAILED", "COMPLETE", "ACTIVE", "SKIPPED", "PENDING"].index
        )
        yield app_id, *key, name, status, sum(
            map(succeeded, task_ends[key])
        ), *sum_byte_metrics(task_ends[key]), submission_time


def jobs(lines):
    job_starts, job_ends = (
        {integer(e, "Job ID"): e for e in parse_events(lines, event_type)[::-1]}
        for event_type in ("JobStart", "JobEnd")
    )
    app_id = get_app_id(lines)
    for job_id in job_starts.keys() - {None}:
        stage_infos = [
            info
            for info in job_starts[job_id].get("Stage Infos", [])
            if integer(info, "Stage ID") is not None
        ]
        name = get_nested_value(
            max(stage_infos, key=lambda info: info["Stage ID"], default=None),
            "Stage Name",
        )
        result = (
            "SUCCEEDED"
            if get_nested_value(job_ends.get(job_id), "Job Result", "Result")
            == "JobSucceeded"
            else "FAILED"
        )
        stage_ids = job_starts[job_id].get("Stage IDs")
        stage_ids = (
            stage_ids
            if stage_ids is not None and None not in map(integer, stage_ids)
            else None
        )
        timestamps = integer(job_starts[job_id], "Submission Time"), integer(
            job_ends.get(job_id), "Completion Time"
        )
        yield app_id, job_id, name, (
            result if job_id in job_ends else "RUNNING"
        ), stage_ids, *timestamps


def loads(lines):
    added_executors = {
        event.get("Executor ID"): event
        for event in parse_events(lines, "ExecutorAdded")[::-1]
    }
    task_ends = defaultdict(list, {executor: [] for executor in added_executors})
    for task_end in parse_events(lines, "TaskEnd"):
        task_ends[get_nested_value(task_end, "Task Info", "Executor ID")].append(
            task_end
        )
    task_ends.pop(None, None)
    run_times = {
        executor_id: sum(
            integer(task_end, "Task Metrics", "Executor Run Time") or 0
            for task_end in task_ends[executor_id]
        )
        for executor_id in task_ends
    }
    for executor_id, executor_tasks in task_ends.items():
        cores = integer(
            added_executors.get(executor_id), "Executor Info", "Total Cores"
        )
        mean_run_time = statistics.mean(run_times.values())
        metrics = (
            run_times[executor_id] / 1000,
            *(size / MIB for size in sum_byte_metrics(executor_tasks)),
            run_times[executor_id] / mean_run_time if mean_run_time else None,
        )
        yield executor_id, cores, len(executor_tasks), len(executor_tasks) - sum(
            map(succeeded, executor_tasks)
        ), *metrics


def parallelism(lines):
    task_infos = [
        task_end.get("Task Info") for task_end in parse_events(lines, "TaskEnd")
    ]
    intervals = [
        (integer(info, "Launch Time"), integer(info, "Finish Time"))
        for info in task_infos
    ]
    if intervals := [
        interval
        for interval in intervals
        if None not in interval and interval[0] < interval[1]
    ]:
        launches, finishes = map(Counter, zip(*intervals, strict=True))
        ms_by_concurrency, concurrency = Counter(), 0
        for timestamp, next_timestamp in pairwise(sorted(launches | finishes)):
            concurrency += launches[timestamp] - finishes[timestamp]
            ms_by_concurrency[concurrency] += next_timestamp - timestamp
        task_ms = sum(finish - launch for launch, finish in intervals)
        elapsed_ms = ms_by_concurrency.total()
        durations = (
            task_ms,
            elapsed_ms,
            ms_by_concurrency[0],
            ms_by_concurrency[1],
            elapsed_ms - ms_by_concurrency[0] - ms_by_concurrency[1],
        )
        yield len(intervals), *(duration / 1000 for duration in durations), max(
            ms_by_concurrency
        ), task_ms / elapsed_ms


def stragglers(lines):
    metrics_by_stage = defaultdict(list)
    for task_end in filter(succeeded, parse_events(lines, "TaskEnd")):
        key = integer(task_end, "Stage ID"), integer(task_end, "Stage Attempt ID")
        if None not in (
            *key,
            run_time := integer(task_end, "Task Metrics", "Executor Run Time"),
        ):
            metrics_by_stage[key].append(
                (run_time, sum(sum_byte_metrics([task_end])[:2]))
            )
    for key, task_metrics in metrics_by_stage.items():
        run_times, bytes_read = zip(*task_metrics, strict=True)
        median, skew_ratio = statistics.median_low(run_times), (
            max(task_metrics)[1] / statistics.mean(bytes_read)
            if sum(bytes_read)
            else None
        )
        yield *key, len(task_metrics), median, max(run_times), sum(
            run_time > 1.5 * median for run_time in run_times
        ), skew_ratio


def footprint(lines):
    replica_sizes, totals = {}, [(0, 0)]
    for event in parse_events(lines, "BlockUpdated", "ExecutorRemoved"):
        info = event.get("Block Updated Info")
        executor_id, block_id = (
            get_nested_value(info, "Block Manager ID", "Executor ID"),
            get_nested_value(info, "Block ID") or "",
        )
        if event["kind"] == "ExecutorRemoved":
            replica_sizes |= {
                key: (0, 0)
                for key in replica_sizes
                if key[0] == event.get("Executor ID")
            }
        elif executor_id is not None and block_id.startswith("rdd_"):
            replica_sizes[executor_id, block_id] = (
                integer(info, "Memory Size") or 0,
                integer(info, "Disk Size") or 0,
            )
        totals.append(
            [
                sum(sizes) / MIB
                for sizes in zip((0, 0), *replica_sizes.values(), strict=True)
            ]
        )
    yield len({block_id for _, block_id in replica_sizes}), *map(
        max, zip(*totals, strict=True)
    ), *totals[-1]


@pytest.mark.parametrize("folder", ["medium_dir", "damaged_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.event_log_stages, stages),
        (queries.event_log_jobs, jobs),
        (queries.executor_load, loads),
        (queries.run_parallelism, parallelism),
        (queries.stage_stragglers, stragglers),
        (queries.cache_footprint, footprint),
    ],
)
def test_query_matches_reference_implementation(
    spark, request, monkeypatch, folder, query, plain
):
    monkeypatch.setattr(tasks, "LINES_PER_SLICE", 20)
    monkeypatch.setattr(tasks, "MILLISECONDS_PER_SLICE", 50)
    data_dir = request.getfixturevalue(folder)
    logs = fetch_rows(
        data_dir,
        "SELECT log_id, list(raw_line ORDER BY line_no) FROM event_logs GROUP BY ALL",
    )
    prepare_lines = list if plain is footprint else dict.fromkeys
    expected = [
        (log_id, *row) for log_id, lines in logs for row in plain(prepare_lines(lines))
    ]

    def sort_by_key(rows: list[tuple]) -> list[tuple]:
        return sorted(rows, key=lambda row: str(row[:4]))

    assert sort_by_key(collect_rows(query(spark, data_dir))) == sort_by_key(expected)


def test_malformed_lines_are_logged(spark, damaged_dir, caplog):
    queries.executor_load(spark, damaged_dir)
    assert "unreadable event log lines: log_id=5, lines=1" in caplog.text


def test_line_order_is_preserved_across_part_files(spark, damaged_dir, tmp_path):
    lines_df = read_table(spark, damaged_dir, "event_logs")
    event_log.restore_logs(lines_df, str(tmp_path / "logs"), lines_per_part=30)
    original, restored = (
        collect_rows(df.orderBy("log_id", "line_no").drop("line_no"))
        for df in (lines_df, event_log.read_log_lines(spark, str(tmp_path / "logs")))
    )
    assert restored == original


def test_rolling_log_parts_are_read_as_single_log(spark, tmp_path):
    for file_name, text in {
        "events_2_app-1": "first",
        "events_10_app-1": "second",
        "app-2.inprogress": "other",
    }.items():
        (tmp_path / file_name).write_text(text)
    lines_by_log = defaultdict(list)
    for log_id, _, line in sorted(
        collect_rows(event_log.read_log_lines(spark, str(tmp_path)))
    ):
        lines_by_log[log_id].append(line)
    assert sorted(lines_by_log.values()) == [["first", "second"], ["other"]]
