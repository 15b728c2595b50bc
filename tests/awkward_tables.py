"""Generate small input tables with a high density of edge cases.

All data is synthetic, including the malformed CSV lines and JSON strings. Values have low cardinality, so ties,
duplicates and boundary cases are common. Keys are skewed: one hot key of each kind holds a third of the rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martforge.sources.csv_exports import HEADER
from martforge.sources.tables import SCHEMAS
from martforge.telemetry.spans import STANDARD_STEPS

FILES_PER_TABLE = 3

NAN, INFINITY = float("nan"), float("inf")
# The first two collide if an ID is ever cast to a double.
CATEGORIES = [2**53, 2**53 + 1, 2**63 - 1, -7, 0]
CATEGORY_CODES = [None, "", "a", "a.b", "a.b.c.d.e", "A.b", "a..b", ".a", "a.", "ab"]
# The last two sort in opposite orders by code point and by UTF-16 code unit.
BRANDS = [
    None,
    "",
    " ",
    "lumo",
    "Lumo",
    " lumo ",
    "lumo\t",
    "lümo",
    "LÜMO",
    'a, "b"',
    "x" * 3000,
    "ｚ",
    "😀",
]
STEPS = [
    *STANDARD_STEPS,
    "10_résumé",
    "warm up.v2",
    "6_export",
    "6_Export",
    "",
    "(none)",
    "ｚ",
    "😀",
]
EVENT_TYPES = (
    ["view"] * 8
    + ["cart"] * 6
    + ["purchase"] * 8
    + ["remove_from_cart", "PURCHASE", "cart ", None]
)
SESSION_STARTS = [
    datetime(2024, 3, 3, 23, 30),
    datetime(2024, 3, 5, 12, 0),
    datetime(2024, 3, 8, 23, 59, 30),
    datetime(2024, 3, 10, 1, 59),
    datetime(2024, 3, 10, 23, 0),
    datetime(2024, 3, 12, 8, 0),
    datetime(2024, 3, 27, 0, 0),
    datetime(2024, 4, 14, 23, 30),
    datetime(2024, 4, 20, 10, 0),
    datetime(1969, 12, 31, 23, 29, 30),
]
SESSION_OFFSETS_SEC = [
    0,
    0,
    1,
    30,
    59,
    59.999999,
    60,
    61,
    1800,
    1861,
    1861.000001,
    3600,
    3600.000001,
    5400,
    9000,
]


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write each input table as several Parquet files. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in rows_by_table.get(name, [])[part::FILES_PER_TABLE]
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, in random order."""
    rng = Random(seed)
    tables = {
        "shop_events": _generate_events(rng),
        "event_csv_lines": _generate_csv_lines(rng),
        "mart_runs": _generate_runs(rng),
        "step_spans": _spans(rng),
        "stage_records": _generate_stages(rng),
        "job_records": _generate_jobs(rng),
        "monitor_dumps": [
            (
                f"dump-{n}",
                _generate_json_array(rng, _generate_stage_object),
                _generate_json_array(rng, _generate_job_object),
            )
            for n in range(80)
        ],
        "report_files": [
            (f"/r/{n}.json", _generate_json_array(rng, _generate_report_object) or "")
            for n in range(60)
        ],
        "run_history": _generate_history(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _skewed_choice(rng: Random, values: Sequence):
    return (
        values[0]
        if rng.random() < 1 / 3
        else values[int(len(values) * rng.random() ** 2)]
    )


def _maybe_null(rng: Random, value, null_rate: float = 0.03):
    return None if rng.random() < null_rate else value


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_events(rng: Random) -> list[tuple]:
    rows = []

    def add_event(
        user: int, session: str | None, event_time: datetime, event_type: str | None
    ) -> None:
        product = _skewed_choice(rng, range(-2, 40))
        category = (
            CATEGORIES[product % 3] if rng.random() < 0.9 else rng.choice(CATEGORIES)
        )
        price = rng.choice(
            [2.0] * 6
            + [2.5, 2.5, 10.0, 10.01, 0.4, 0.39, 0.125, -0.125, 0.0, 250.0, NAN, None]
        )
        if category == -7 and rng.random() < 0.2:
            price = INFINITY
        delivery_date = event_time.date() + timedelta(
            days=rng.choice([0] * 8 + [1, 2, 3, 3, 4, 16, -1])
        )
        category_code = rng.choice(CATEGORY_CODES)
        brand = rng.choice(BRANDS)
        fields = (
            event_time,
            event_type,
            product,
            category,
            category_code,
            brand,
            price,
            user,
            session,
        )
        rows.append(
            (*(_maybe_null(rng, field, 0.02) for field in fields), delivery_date)
        )

    for _ in range(260):
        user, start = _skewed_choice(rng, range(-3, 70)), rng.choice(SESSION_STARTS)
        session = rng.choice(
            [
                f"s{user}",
                f"S{user}",
                f"s{user}-{start}",
                f"s{user}-{start}",
                f"s{user + 1}",
            ]
        )
        for _ in range(rng.randint(1, 16)):
            add_event(
                user,
                session,
                start + timedelta(seconds=rng.choice(SESSION_OFFSETS_SEC)),
                rng.choice(EVENT_TYPES),
            )
    for second in range(90):
        add_event(
            500,
            "",
            datetime(2024, 3, 10, 2, 29, 20) + timedelta(seconds=second),
            "view",
        )
    chained_users = rng.sample(range(1000, 1040), 40)
    for i, user in enumerate(chained_users):
        for session in (i, i + 1, i, i + 1):
            add_event(user, f"chain-{session}", SESSION_STARTS[1], "view")

    redelivered_rows = [
        (*row[:-1], row[-1] + timedelta(days=rng.choice([0, 0, 1, 3, 9])))
        for row in rng.sample(rows, 250)
    ]
    purchase = (SESSION_STARTS[1], "purchase", 1, CATEGORIES[1], None, None, 2.0)
    for num_purchases in (16, 17, 50, 51):
        rows += [
            (*purchase, 600 + num_purchases, None, SESSION_STARTS[1].date())
        ] * num_purchases
    return rows + redelivered_rows


def _generate_csv_lines(rng: Random) -> list[tuple]:
    bad_ids = [
        "",
        '""',
        "anonymous",
        "1.213E+18",
        str(2**63),
        "9" * 39,
        " 7",
        "7 ",
        "7.0",
        "7L",
        "٧",
    ]
    timestamps = [
        "2024-03-10 02:30:00 UTC",
        "2024-02-29 23:59:59 UTC",
        '"2024-03-04 08:30:34 UTC"',
    ]
    bad_timestamps = [
        "",
        "2023-02-29 00:00:00 UTC",
        "2024-03-04 24:00:00 UTC",
        "2024-03-04 08:30:34",
        "2024-3-4 8:30:34 UTC",
    ]
    prices = ["1.50", "0", "-3.25", '"4.20"', "1e2", ".5", "5."]
    bad_prices = ["", "NaN", "nan", "n/a", '"4,20"', "Infinity", "1e999", "1d", " 1.5"]
    brands = [
        "",
        "lumo",
        " Lümo ",
        '"a, b"',
        '"say ""hi"""',
        "back\\",
        '"back\\"',
        "#1",
        '"' + "x" * 5000 + '"',
    ]

    def generate_line(error_rate: float) -> str:
        def generate_field(valid_values: Sequence, bad_values: Sequence[str]) -> str:
            return str(
                rng.choice(bad_values)
                if rng.random() < error_rate
                else _skewed_choice(rng, valid_values)
            )

        fields = [
            generate_field(timestamps, bad_timestamps),
            generate_field(["view", "cart"], ["", "View "]),
            generate_field(range(1, 15), bad_ids),
            generate_field(CATEGORIES, bad_ids),
            "",
            rng.choice(brands),
            generate_field(prices, bad_prices),
            generate_field([3_000_000_000, '"2"', "003", 4, 5], bad_ids),
            generate_field(["s1", "s2"], [""]),
        ]
        full_line = ",".join(fields)
        truncated_lines = [",".join(fields[:8]), ",".join(fields[:5]) + ',"cut, of']
        malformed_lines = [
            "",
            "  ",
            HEADER,
            full_line + ",",
            full_line + ",extra",
            *truncated_lines,
        ]
        return rng.choice(malformed_lines) if rng.random() < error_rate else full_line

    swapped_header = (
        HEADER.replace("product_id", "@")
        .replace("user_id", "product_id")
        .replace("@", "user_id")
    )
    files = {
        "big.csv": [HEADER, *(generate_line(0.08) for _ in range(600))],
        "007": [HEADER, *(generate_line(0.0) for _ in range(60))],
        "a b+c%20/é=*.csv": [HEADER, *(generate_line(0.3) for _ in range(120))],
        "swapped.csv": [
            swapped_header,
            HEADER,
            *(generate_line(0.0) for _ in range(70)),
        ],
        "only-header.csv": [HEADER],
        "narrow.csv": [
            'a,"b,c",,a',
            f"1,{2**31},{2**63},{'9' * 39}",
            f"-{2**31},1,1,1",
            "1,2",
        ],
        "blank-header.csv": ["", "12", "", "13"],
        "headless.csv": [None, HEADER, generate_line(0.0)],
    }
    rows = (
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    )
    return [row for row in rows if row[-1] is not None]


def _generate_app_id(rng: Random) -> str:
    return f"app-{_skewed_choice(rng, range(60))}"


def _generate_metric_value(rng: Random) -> int | None:
    return rng.choice([None, 0, 1, 131072, 393216, 5 * 2**30, rng.randrange(10**8)])


def _generate_runs(rng: Random) -> list[tuple]:
    return [
        (
            f"run-{i}",
            _maybe_null(rng, _generate_app_id(rng), 0.1),
            rng.choice(SESSION_STARTS),
            _skewed_choice(rng, [1, 3, 12]),
            rng.random() < 0.3,
            _skewed_choice(rng, [1, 1, 3, 10]),
            rng.choice([None, 0.0, 2.675, 0.125, 0.135, 101.4567]),
        )
        for i in range(140)
    ]


def _spans(rng: Random) -> list[tuple]:
    rows = []
    for seq in range(900):
        start_ms = rng.randrange(-4, 40) * 500
        duration_ms = rng.choice(
            [0, 1, 5, 15, 500, 1005, 2675, 4096, 16_000, 10**7, -1005]
        )
        run_no = 0 if rng.random() < 1 / 3 else rng.randrange(5, 145)
        rows.append(
            (
                f"run-{run_no}",
                seq,
                rng.choice(STEPS),
                start_ms,
                _maybe_null(rng, start_ms + duration_ms),
            )
        )
    return _add_duplicates(rng, [*rows, ("run-1", 1, STEPS[0], 0, None)])


def _generate_stages(rng: Random) -> list[tuple]:
    rows = [
        (
            _generate_app_id(rng),
            _maybe_null(rng, _skewed_choice(rng, range(-1, 12)), 0.1),
            _maybe_null(rng, rng.randrange(2)),
            rng.choice([None, "", "scan"]),
            rng.choice(
                [
                    "COMPLETE",
                    "COMPLETE",
                    "complete",
                    "COMPLETE ",
                    "SKIPPED",
                    "FAILED",
                    None,
                ]
            ),
            _maybe_null(rng, rng.randrange(9), 0.2),
            *(_generate_metric_value(rng) for _ in range(3)),
            _maybe_null(
                rng, rng.randrange(-6, 50) * 500 + rng.choice([0, 0, -1, 5]), 0.2
            ),
        )
        for _ in range(300)
    ]
    return _add_duplicates(rng, rows)


def _generate_jobs(rng: Random) -> list[tuple]:
    rows = [
        (
            _generate_app_id(rng),
            _maybe_null(rng, rng.randrange(-1, 9), 0.1),
            rng.choice([None, "", "count"]),
            rng.choice(["SUCCEEDED", "SUCCEEDED", "succeeded", "FAILED", None]),
            _maybe_null(
                rng,
                [
                    _maybe_null(rng, _skewed_choice(rng, range(-1, 14)), 0.1)
                    for _ in range(rng.randrange(5))
                ],
                0.1,
            ),
        )
        for _ in range(220)
    ]
    return _add_duplicates(rng, rows)


def _generate_history(rng: Random) -> list[tuple]:
    def generate_metrics() -> dict:
        names = ("jobs_count", "stages_count", "stages_completed")
        counts = {name: _maybe_null(rng, rng.randrange(60), 0.2) for name in names}
        return {
            **counts,
            "shuffle_read_mb": _maybe_null(rng, 96.08, 0.2),
            "shuffle_write_mb": 0.0,
        }

    def generate_timings() -> list[tuple]:
        steps = rng.sample(STEPS, rng.randrange(8))
        return [
            (step, rng.choice([None, 0.0, 0.25, -1.5, 8.0, 8.01, 16.0]))
            for step in steps
        ]

    def generate_fields() -> list:
        return [
            _maybe_null(rng, value, 0.15)
            for value in (35.09, 1e-7, generate_metrics(), generate_timings())
        ]

    return [
        (f"old-{i}", rng.choice(["1Node_Opt-False", '3Node "é"\n']), *generate_fields())
        for i in range(40)
    ]


def _generate_json_object(
    rng: Random,
    integers: Sequence[str] = (),
    numbers: Sequence[str] = (),
    **extra_fields,
) -> dict:
    """Generate a JSON object with random key order, occasional missing keys and wrongly typed values."""
    non_numbers = [
        None,
        "12",
        "n/a",
        "",
        True,
        [1, {"jobId": 2}],
        {"status": "COMPLETE"},
    ]
    fields = {}
    for key in integers:
        fields[key] = (
            rng.choice([*non_numbers, 1.5, 2.0, 2**70])
            if rng.random() < 0.2
            else rng.randrange(10**7)
        )
    for key in numbers:
        fields[key] = (
            rng.choice(non_numbers)
            if rng.random() < 0.2
            else rng.choice([3, 0.25, 7.5, 15, -2.5, 1e-9])
        )
    fields.update(extra_fields)
    return {
        key: fields[key]
        for key in rng.sample(list(fields), len(fields))
        if rng.random() < 0.9
    }


def _generate_stage_object(rng: Random) -> dict:
    return _generate_json_object(
        rng,
        [
            "stageId",
            "attemptId",
            "numCompleteTasks",
            "shuffleReadBytes",
            "shuffleWriteBytes",
        ],
        name=rng.choice([None, "", 'scan "é"\n\\ 😀', "],[{"]),
        status=rng.choice(["COMPLETE", "COMPLETE", "complete", "SKIPPED", None]),
        details={"stageId": -1, "tasks": [{}]},
    )


def _generate_job_object(rng: Random) -> dict:
    stage_ids = [
        [7, 5, 5],
        [3],
        [],
        None,
        [1, None],
        [1, "2"],
        [1.5],
        [1, {"jobId": 9}, 2],
        [[1]],
        4,
        "[4]",
    ]
    status = rng.choice(["SUCCEEDED", "SUCCEEDED", "succeeded", "FAILED"])
    return _generate_json_object(
        rng,
        ["jobId"],
        name=rng.choice([None, "count"]),
        status=status,
        stageIds=rng.choice(stage_ids),
    )


def _generate_report_object(rng: Random) -> dict:
    metrics = _generate_json_object(
        rng,
        ["jobs_count", "stages_count", "stages_completed"],
        ["shuffle_read_mb", "shuffle_write_mb"],
    )
    timings = _generate_json_object(rng, numbers=rng.sample(STEPS, rng.randrange(6)))
    return _generate_json_object(
        rng,
        numbers=["execution_time_sec", "memory_used_mb"],
        experiment=rng.choice([None, "1Node_Opt-False", "3Node_Opt-True"]),
        spark_api_metrics=rng.choice([metrics] * 6 + [None, 5, [1]]),
        stages_timing=rng.choice([timings] * 6 + [None, "none", [1]]),
    )


def _generate_json_array(rng: Random, make_object) -> str | None:
    objects = [make_object(rng) for _ in range(rng.randint(1, 5))]
    text = json.dumps(
        objects + objects[:1],
        indent=rng.choice([None, 2]),
        ensure_ascii=rng.random() < 0.5,
    )
    malformed = [
        None,
        "",
        " ",
        "null",
        "<html>502</html>",
        json.dumps(objects[0]),
        json.dumps([*objects, None]),
        json.dumps([*objects, 7]),
        json.dumps([objects]),
        text[:-1],
        text[: len(text) // 2],
        text + " x",
        text + "]",
        text + text,
        text + "," + text,
        "[{'status': 'COMPLETE'}]",
    ]
    return (
        rng.choice(malformed)
        if rng.random() < 0.4
        else rng.choice([text] * 8 + [f"\n {text}\n", "[]", "[{}]"])
    )
