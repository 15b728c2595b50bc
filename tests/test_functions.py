"""Tests for column expressions against Python's parsers and arithmetic. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import json
import math
import re
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col

from martforge.functions.csv_text import parse_id, parse_price, split_fields
from martforge.functions.json_text import parse_object_array
from martforge.functions.times import epoch_micros, event_hour
from martforge.functions.units import seconds, two_places
from martforge.sources.tables import create_small_table


def generate_strings(tokens: list[str], max_tokens: int) -> list[str]:
    return [
        "".join(parts)
        for length in range(max_tokens + 1)
        for parts in product(tokens, repeat=length)
    ]


def apply_column_function(
    spark, function, values: list, data_type: str = "string", name: str = "value"
) -> list:
    df = create_small_table(
        spark, [(value,) for value in values], f"{name} {data_type}"
    )
    return [row[0] for row in df.select(function(col(name))).collect()]


def test_parse_id_accepts_only_digits_with_optional_sign(spark):
    def reference_parse_id(text: str) -> int | None:
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            else None
        )

    inputs = generate_strings([*"07+-. \nexL_٧", str(2**63 - 1), str(2**63)], 3)
    assert apply_column_function(spark, parse_id, inputs) == list(
        map(reference_parse_id, inputs)
    )


def test_parse_price_accepts_only_finite_decimals_or_nan_literal(spark):
    def reference_parse_price(text: str) -> float | None:
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?", text
        )
        return float(text) if is_number and math.isfinite(float(text)) else None

    inputs = generate_strings([*"0-.,e df", "999", "0x1p", "0X1p", "inf", "nan"], 3)
    assert apply_column_function(spark, parse_price, inputs) == list(
        map(reference_parse_price, inputs)
    )
    assert math.isnan(apply_column_function(spark, parse_price, ["NaN"])[0])


def test_split_fields_matches_csv_module_for_varying_field_counts(spark):
    fields = ["", "a", " ", '""', '"a,b"', '"a""b"', '""""', 'a"b', '","']
    lines = [
        ",".join(parts)
        for field_count in (2, 3)
        for parts in product(fields, repeat=field_count)
    ] + ['a,"cut, of']
    assert apply_column_function(spark, split_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_parse_object_array_returns_null_for_truncated_json(spark):
    text = json.dumps([{"id": 1, "name": "a]"}, {"id": "wrong", "more": [[], {}]}, {}])
    prefixes = [text[:end] for end in range(len(text) + 1)]
    parsed = apply_column_function(
        spark, lambda value: parse_object_array(value, "id: bigint"), prefixes
    )
    assert parsed == [None] * len(text) + [[(1,), (None,), (None,)]]


def test_milliseconds_round_half_even_to_hundredths_of_a_second(spark):
    values = list(range(-3000, 3000, 5))
    rounded = apply_column_function(
        spark, lambda value: two_places(seconds(value)), values, "bigint"
    )
    assert rounded == [round(value, -1) / 1000 for value in values]


@pytest.mark.usefixtures("other_time_zone")
def test_timestamp_arithmetic_ignores_dst_transitions(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2024, 3, 10, 2, 45),
        datetime.max,
    ]
    expected_micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    expected_hours = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert (
        apply_column_function(spark, epoch_micros, timestamps, "timestamp_ntz")
        == expected_micros
    )
    assert (
        apply_column_function(
            spark,
            lambda _: event_hour(),
            timestamps,
            "timestamp_ntz",
            name="event_time",
        )
        == expected_hours
    )
