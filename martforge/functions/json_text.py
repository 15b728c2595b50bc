"""Strict JSON parsing in which a type mismatch nulls only the affected value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    schema_of_variant,
    size,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object_array(text: Column, fields_ddl: str) -> Column:
    """Parse a well-formed JSON array of objects with the given fields. Return null for any other input.

    By default, ``from_json`` treats a single object as a one-element array and ignores trailing content
    after the closing bracket. To reject both cases, the input is wrapped in an outer array and
    followed by an empty sentinel array, which is only reached if there is no trailing content.
    """
    wrapped = concat(lit("["), text, lit(",[]]"))
    parsed = from_json(
        wrapped, f"array<array<struct<{fields_ddl}>>>", _STRICT_JSON_OPTIONS
    )
    # Bind the value to a lambda argument so it is evaluated once, however often the validation references it.
    return transform(array(parsed), _elements_if_all_objects)[0]


def _elements_if_all_objects(outer_array: Column) -> Column:
    elements = get(outer_array, 0)
    return when(
        (size(outer_array) == 2)
        & forall(elements, lambda element: element.isNotNull()),
        elements,
    )


def json_number(value: Column) -> Column:
    """Cast a numeric variant to double. Return null for strings, booleans, arrays and objects."""
    is_numeric = schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_numeric, value.try_cast("double"))


def json_whole_number(value: Column) -> Column:
    """Cast a variant to long if it is a whole number, including values like ``3.0``; otherwise return null."""
    return when(json_number(value) % 1 == 0, value.try_cast("long"))


def json_integer(value: Column) -> Column:
    """Cast a variant to long if it is an integer literal; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_integers(values: Column) -> Column:
    """Cast an array of variants to longs. Return null if any element is null or not a 64-bit integer."""
    integers = transform(values, json_integer)
    return when(forall(integers, lambda integer: integer.isNotNull()), integers)


def json_object(text: Column) -> Column:
    """Parse exactly one well-formed JSON object as a variant. Return null for any other input."""
    # As in parse_object_array, the sentinel is only reached if there is no trailing content.
    outer_array = try_parse_json(concat(lit("["), text, lit(',"end"]')))

    def unwrap_object(parsed: Column) -> Column:
        return when(
            try_variant_get(parsed, "$[1]", "string") == "end",
            variant_get(parsed, "$[0]", "variant"),
        )

    return when(text.rlike(r"\A\s*\{"), transform(array(outer_array), unwrap_object)[0])


def json_number_map(variant_map: Column) -> Column:
    """Convert a map of variants to a map of doubles, keeping the last value for duplicate keys."""
    keys = map_keys(variant_map)
    entries = map_entries(variant_map)
    deduplicated_entries = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    deduplicated_map = when(
        has_duplicates, map_from_entries(deduplicated_entries)
    ).otherwise(variant_map)
    return transform_values(deduplicated_map, lambda _, value: json_number(value))
