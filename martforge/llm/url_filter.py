"""URL filtering with host and path allowlists and blocklists, without joining or shuffling the pages.

Each URL produces a few candidate keys: a host suffix followed by a path prefix, at the lengths used by the
rules. The candidate keys of the whole corpus form the universe of a Bloom filter cascade, which gives an exact
membership test against the rules. Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from martforge.llm.cascade import build_cascade
from martforge.llm.frames import unwrap_rows, wrap_rows
from martforge.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
# Limits each cascade, which is sent to every task, to about 8 MB. Longer rule lists take multiple passes.
RULES_PER_PASS = 2_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_TYPE = "struct<length: int, host_length: int, rule: string, blocks: boolean>"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a table for :func:`apply_url_rules` from a short list of pairs like ``("block", "example.com/ads/")``."""
    pairs = array(*(struct(lit(verdict), lit(rule)) for verdict, rule in rules))
    return spark.range(0, 1, 1, 1).select(
        inline(pairs.cast("array<struct<verdict: string, rule: string>>"))
    )


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules_df`` has the columns ``verdict`` and ``rule``, a host with an optional path. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by
    the longer host and then by ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules
    that are null, have no host, or have a verdict other than ``allow`` or ``block`` raise ``ValueError``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path continues
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows are preserved and empty
    input gives empty output. Other columns pass through unless they share a name with an output column.
    ``pages_df`` is scanned more than once and must not change between scans.
    """
    rules_df, metrics = materialize_with_metrics(
        _with_rule_keys(rules_df),
        "url-rules",
        shapes=collect_set("shape"),
        invalid=count_if(~col("valid")),
    )
    if metrics["invalid"]:
        raise ValueError(
            f"{metrics['invalid']} rules have no host or a verdict other than {ALLOW} and {BLOCK}"
        )
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    rows = wrap_rows(
        pages_df, host=_ascii_lower(host), path=path, best=lit(None).cast(_MATCH_TYPE)
    )
    shapes = sorted(metrics["shapes"])
    universe_size = pages_df.count() * len(shapes)

    num_passes = math.ceil(metrics["rows"] / RULES_PER_PASS)
    for pass_index in range(num_passes):
        rows = materialize(rows, "judged-urls") if pass_index else rows
        pass_rules_df = rules_df.filter(
            pmod(xxhash64("key"), lit(num_passes)) == pass_index
        )
        rows = rows.withColumn(
            "best",
            greatest(
                "best", _find_best_match(rows, pass_rules_df, shapes, universe_size)
            ),
        )

    verdict = (
        when(col("best").isNull(), default)
        .when(col("best.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return unwrap_rows(
        rows, host=col("host"), path=col("path"), rule=col("best.rule"), verdict=verdict
    )


def _with_rule_keys(rules_df: DataFrame) -> DataFrame:
    """Normalize rules to lookup keys and flag valid ones. ``shape`` holds the host's label count and path length."""
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    return rules_df.select(
        concat(host, path).alias("key"),
        (col("verdict") == BLOCK).alias("blocks"),
        concat_ws(" ", F.size(split(host, r"\.")), length(path)).alias("shape"),
        coalesce((host != "") & col("verdict").isin(ALLOW, BLOCK), lit(False)).alias(
            "valid"
        ),
    )


def _find_best_match(
    rows: DataFrame, rules_df: DataFrame, shapes: list[str], universe_size: int
) -> Column:
    """Return each URL's best match, using one cascade to detect rule keys and another to separate block from allow."""
    candidate_keys = transform(
        lit([[int(size) for size in shape.split()] for shape in shapes]),
        lambda shape: concat(
            call_function("substring_index", col("host"), lit("."), -shape[0]),
            left("path", shape[1]),
        ),
    )
    rule_cascade = build_cascade(
        rules_df, rows.select(explode(candidate_keys).alias("key")), universe_size
    )
    block_cascade = build_cascade(rules_df.filter("blocks"), rules_df, RULES_PER_PASS)

    def build_match(key: Column) -> Column:
        return struct(
            length(key),
            length(substring_index(key, "/", 1)),
            key,
            block_cascade.contains(key),
        )

    return array_max(
        transform(F.filter(candidate_keys, rule_cascade.contains), build_match)
    ).cast(_MATCH_TYPE)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
