"""Credential detection and redaction, including multi-part credentials whose parts look harmless in isolation.

A credential has up to three parts: an identifier, a secret and an endpoint. Matches of strong patterns are
always reported. A weak match (a username, host or random string) is reported only if an interval join finds
a complementary part nearby in the same scope.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    sort_array,
    struct,
    when,
)

from martforge.llm.frames import ROW_KEY, row_key, unwrap_rows, wrap_rows
from martforge.llm.workers import make_text_udf, sanitize_text
from martforge.operators.joins import lookup_join
from martforge.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 256
MASK = "[REDACTED]"


class CredentialPattern(NamedTuple):
    """Detection rule for one kind of credential part.

    ``pattern`` must be valid for both RE2 and ``re``, and end in a group that captures the part's value. Values
    shorter than ``min_length`` or with fewer than ``min_entropy`` bits of entropy per character are dropped.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1
    min_entropy: float = 0.0


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]{1,252}[A-Za-z0-9](?::[0-9]{2,5})?"
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        True,
        8,
    ),
    CredentialPattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]{12,})", True),
    CredentialPattern("hex", SECRET, r"([0-9a-f]{32,})", True),
    CredentialPattern(
        "password",
        SECRET,
        rf"""(?i:password|passwd|passphrase|pwd|(?:\b|_)pass){_ASSIGNMENT_PATTERN}([^\s"';,\[]{{4,}})""",
    ),
    CredentialPattern(
        "random", SECRET, r"([A-Za-z0-9+/_-]{24,}={0,2})", min_entropy=4.2
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i:user_?(?:name|id)?|login|\buid|(?:client|app|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]{{2,}})",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}((?:[a-z]{{2,12}}://)?{_HOST_PATTERN})",
    ),
    CredentialPattern(
        "service",
        ENDPOINT,
        rf"((?:postgres(?:ql)?|mysql|mongodb|redis|amqps?|s?ftp|ssh|ldaps?)://{_HOST_PATTERN})",
    ),
    CredentialPattern(
        "api", ENDPOINT, rf"(https?://(?:api|auth|login|s3|sts)[.-]{_HOST_PATTERN})"
    ),
)

# A scope ends at a blank line, a section header like [staging] or a document separator.
_SCOPE_END_PATTERN = re.compile(
    r"\n[ \t]*(?:\[[^\]\n]{1,80}\][ \t]*|---[ \t]*)?\r?(?=\n)"
)
_PART_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "shape": pa.int32(),
        "end": pa.int32(),
        "value_start": pa.int32(),
        "kind": pa.string(),
        "role": pa.string(),
        "strong": pa.bool_(),
        "scope": pa.int32(),
    }
)


def find_credentials(
    docs: DataFrame,
    shapes: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_LINK_DISTANCE,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``credentials`` column of the parts detected in each full text, sorted by start, then ``shapes`` order.

    Each part has a ``kind``, ``role`` and ``scope``, the code point offsets ``start``, ``value_start`` and ``end``,
    and the flags ``strong`` and ``linked``. A secret is linked to a non-overlapping identifier or endpoint in the
    same scope that is at most ``reach`` characters away. Unlinked weak parts are dropped.

    Null or empty text has no parts. Parts are never linked across rows, even if ids are null or equal. Duplicate rows
    are preserved and empty input gives empty output. Other columns pass through; ``credentials`` is overwritten.
    """
    return unwrap_rows(
        _with_credentials(docs, shapes, reach, key, text_col),
        credentials=coalesce("credentials", array()),
    )


def redact_credentials(
    docs: DataFrame,
    shapes: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_LINK_DISTANCE,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace the value of every part detected by :func:`find_credentials` with ``MASK``.

    Overlapping values share one mask. All rows and columns are preserved, and null or credential-free text is
    unchanged. Only texts that match a pattern are joined; the rest are never shuffled.
    """
    matches_pattern_udf = make_text_udf(
        docs.sparkSession, partial(_matches_any_pattern, tuple(shapes)), pa.bool_()
    )
    rows = wrap_rows(docs, is_suspect=matches_pattern_udf(text_col))
    candidates = unwrap_rows(materialize(rows.filter("is_suspect"), "suspects"))
    original_text = col("row")[text_col]
    credentials = col("credentials")
    masked_text = arrow_udf(_mask_values, "string")(
        when(credentials.isNotNull(), sanitize_text(original_text)), credentials
    )
    redacted = unwrap_rows(
        _with_credentials(candidates, shapes, reach, key, text_col),
        **{text_col: coalesce(masked_text, original_text)},
    )
    return unwrap_rows(rows.filter(~col("is_suspect"))).union(redacted)


def _with_credentials(
    docs: DataFrame,
    shapes: Sequence[CredentialPattern],
    reach: int,
    key: str,
    text_col: str,
) -> DataFrame:
    if reach < 1:
        raise ValueError(f"reach must be positive, not {reach}")
    rows = wrap_rows(docs, **row_key(text_col, key))
    extract_parts_udf = make_text_udf(
        docs.sparkSession, partial(_extract_parts, tuple(shapes)), pa.list_(_PART_TYPE)
    )
    extracted = rows.select(
        *ROW_KEY, extract_parts_udf(col("row")[text_col]).alias("parts")
    )
    parts = materialize(
        extracted.select(*ROW_KEY, inline("parts")).distinct(), "credential-parts"
    )
    reported_parts = _link_nearby_parts(parts, reach).filter(
        col("strong") | col("linked")
    )
    sorted_parts = sort_array(collect_list(struct(*_PART_TYPE.names, "linked")))
    return lookup_join(
        rows,
        reported_parts.groupBy(*ROW_KEY).agg(sorted_parts.alias("credentials")),
        ROW_KEY,
        "left",
    )


def _matches_any_pattern(
    shapes: Sequence[CredentialPattern], texts: pa.Array
) -> pa.Array:
    return reduce(
        pc.or_,
        (pc.match_substring_regex(texts, rule.pattern) for rule in shapes),
        pc.is_null(texts),
    )


def _extract_parts(shapes: Sequence[CredentialPattern], texts: pa.Array) -> pa.Array:
    """Prefilter texts with RE2, which is much faster than ``re``, then get offsets from the few matches with ``re``."""
    rule_indices_by_row: dict[int, list[int]] = {}
    for rule_index, rule in enumerate(shapes):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            rule_indices_by_row.setdefault(row, []).append(rule_index)
    parts = [
        (
            _extract_text_parts(texts[row].as_py(), shapes, rule_indices_by_row[row])
            if row in rule_indices_by_row
            else []
        )
        for row in range(len(texts))
    ]
    return pa.array(parts, pa.list_(_PART_TYPE))


def _extract_text_parts(
    text: str, shapes: Sequence[CredentialPattern], rule_indices: list[int]
) -> list[tuple]:
    scope_ends = [match.end() for match in _SCOPE_END_PATTERN.finditer(text)]
    parts, seen_spans = [], set()
    for rule_index in rule_indices:
        kind, role, pattern, strong, min_length, min_entropy = shapes[rule_index]
        for match in re.finditer(pattern, text, re.ASCII):
            is_candidate = strong or match.span(1) not in seen_spans
            if (
                is_candidate
                and len(match[1]) >= min_length
                and _entropy(match[1]) >= min_entropy
            ):
                seen_spans.add(match.span(1))
                scope = bisect_right(scope_ends, match.start())
                parts.append(
                    (
                        match.start(),
                        rule_index,
                        match.end(),
                        match.start(1),
                        kind,
                        role,
                        strong,
                        scope,
                    )
                )
    return parts


def _entropy(value: str) -> float:
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)


def _link_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked`` using an interval join on buckets of ``reach`` characters, so each join key has few parts."""
    start, end = col("start"), col("end")

    def explode_buckets(*positions: Column) -> Column:
        return explode(
            array_distinct(array(*(floor(position / reach) for position in positions)))
        )

    left_parts = parts.withColumn(
        "stretch", explode_buckets(start - reach, start, end, end + reach)
    )
    right_parts = parts.select(
        *ROW_KEY,
        "scope",
        struct("role", start, end).alias("other"),
        explode_buckets(start, end).alias("stretch"),
    )
    gap = greatest(col("other.start") - end, start - col("other.end"))
    is_complementary = (col("role") == SECRET) != (col("other.role") == SECRET)
    # Every part matches at least itself, so the inner join drops none.
    return (
        left_parts.join(right_parts, [*ROW_KEY, "scope", "stretch"])
        .groupBy(*parts.columns)
        .agg(bool_or(is_complementary & gap.between(0, reach)).alias("linked"))
    )


def _mask_values(texts: pa.Array, credentials: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), credentials.to_pylist(), strict=True)
    return pa.array(
        [
            parts and MASK.join(_iter_unmasked_segments(text, parts))
            for text, parts in rows
        ],
        pa.string(),
    )


def _iter_unmasked_segments(text: str, parts: list[dict]) -> Iterator[str]:
    cursor = 0
    for start, end in sorted((part["value_start"], part["end"]) for part in parts):
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]
