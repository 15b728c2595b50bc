"""Strict parsing of CSV fields.

Spark's casts trim whitespace and accept literals such as ``1d`` or ``Infinity``. These indicate
a malformed export, so the format of each value is validated as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from martforge.functions.events import is_finite

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"
)
UTC_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"

# Matches a comma and the following field. An unclosed quote extends to the end of the line.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+[^,]*+|[^,]*+)'


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer without an intermediate cast to double. Return null if invalid."""
    return when(
        _has_digits_at_both_ends(text) | text.rlike(INTEGER_PATTERN),
        text.try_cast("long"),
    )


def parse_price(text: Column) -> Column:
    """Parse a finite number or NaN. Return null for anything else, including decimal commas."""
    value = text.try_cast("double")
    is_hexadecimal = text.startswith("0x") | text.startswith("0X")
    is_valid_format = (_has_digits_at_both_ends(text) & ~is_hexadecimal) | text.rlike(
        NUMBER_PATTERN
    )
    return when(is_valid_format & (is_finite(value) | (text == "NaN")), value)


def parse_time(text: Column) -> Column:
    """A valid time written like ``2024-03-04 08:30:34 UTC`` as that clock time, or null."""
    return when(
        text.rlike(UTC_TIME_PATTERN), substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def pushdown_barrier(*columns: Column) -> Column:
    """Project the given named columns while blocking predicate pushdown.

    Spark would otherwise push filters below the projection and reparse the text for every predicate.
    """
    return inline(array(struct(*columns)))


def split_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, unquoting them but preserving whitespace.

    Use ``from_csv`` when the column count is known; this is for files whose header determines it.
    """
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _has_digits_at_both_ends(text: Column) -> Column:
    """Check for a digit at each end, where casts are lenient. Validates most values much faster than a regex."""
    return substring(text, 1, 1).between("0", "9") & substring(text, -1, 1).between(
        "0", "9"
    )


def _unquote(field: Column) -> Column:
    stripped = regexp_replace(field, r'\A"|"\z', "")
    return when(
        field.startswith('"'), replace(stripped, lit('""'), lit('"'))
    ).otherwise(field)
