"""Quality rules in built-in functions only: repetition within a text, and boilerplate across a host's texts.

Menus, footers and cookie banners give themselves away by standing in many documents of one host. Lines
are counted as 64-bit hashes, so no text is shuffled unless the text, cleaned or not, is asked for.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from martforge.llm.frames import ROW_KEY, let, row_key, unwrap_rows, wrap_rows
from martforge.operators.joins import lookup_join, salted_join
from martforge.sources.scratch import materialize

WINDOW_WORDS = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE = " \t\n\v\f\r"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
_START_BITS = 32


@dataclass(frozen=True)
class QualityThresholds:
    """What a document must meet, and when a line is boilerplate.

    A line may stand in ``line_share`` of its host's documents, but always in ``line_floor`` of them and never
    in more than ``line_ceiling``. Without boilerplate a document must still have ``min_words`` words and
    ``min_left_percent`` of those that it had.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    line_share: float = 0.005
    line_floor: int = 4
    line_ceiling: int = 1000
    min_left_percent: int = 25


def assess_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add the ``STATISTICS`` of each whole text, what is left of it without boilerplate, and a verdict.

    - ``base_failed``: the text has too few words, or too many of them lie in repeated five-word windows.
    - ``removed_lines``, ``removed_words`` and ``clean_text``: its boilerplate, and the other lines as they were.
    - ``depleted``: boilerplate was removed and too little is left. ``kept``: neither failed nor depleted.

    Lines are compared by their lower-cased letters, so that dates and counters do not hide a template; a line
    without letters always stays. Equal texts count as one document, or copies would wipe each other out.

    A null or empty text has no words and fails; its ``clean_text`` is unchanged. Rows without a host form one
    host. Ids may be null or equal. Repeated rows repeat and no rows give none. Other columns pass through,
    unless they have the name of a result.
    """
    results = (
        *STATISTICS,
        "base_failed",
        "removed_lines",
        "removed_words",
        "depleted",
        "kept",
        "clean_text",
    )
    return unwrap_rows(
        _assess(docs, limits, key, text, host), **{name: col(name) for name in results}
    )


def filter_by_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """The rows that :func:`assess_quality` keeps, with their own columns and without boilerplate in the text."""
    return unwrap_rows(
        _assess(docs, limits, key, text, host).filter("kept"),
        **{text: col("clean_text")},
    )


def _with_statistics(rows: DataFrame, text: Column) -> DataFrame:
    """Add the ``STATISTICS`` of a text that is not null. Those that no verdict needs cost nothing unless read.

    ``line_words`` is the number of words in each line, so that removed words can be counted without the text.
    """

    def of_words(by_line: Column) -> Column:
        words = flatten(by_line)
        return struct(
            size(words).cast("long").alias("n_words"),
            let(words, _count_words_in_repeated_windows)
            .cast("long")
            .alias("n_repeat_words"),
            transform(by_line, size).alias("line_words"),
        )

    words_by_line = transform(
        split(text, "\n"), lambda line: regexp_extract_all(line, lit(_WORD_PATTERN), 0)
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    unspaced = reduce(lambda rest, space: replace(rest, lit(space)), _WHITESPACE, text)
    # A generator keeps the optimizer from splitting the words again for each filter on their counts.
    return rows.select("*", inline(array(let(words_by_line, of_words)))).withColumns(
        {
            "word_chars": length(unspaced).cast("long"),
            "n_symbols": length(regexp_replace(text, _NON_SYMBOL_PATTERN, "")).cast(
                "long"
            ),
            "n_dup_lines": let(
                lines, lambda found: size(found) - size(array_distinct(found))
            ).cast("long"),
        }
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Hashes show cheaply which windows may repeat, in most texts none. Only those are compared by their words."""

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def spelled_out(tag: Column) -> Column:
        start = tag.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    def covered(hashes: Column) -> Column:
        # A tag holds part of a window's hash above its start: plain numbers sort much faster than structs.
        tags = transform(
            hashes, lambda value, start: shiftleft(value, _START_BITS) + start
        )
        suspects = transform(
            _items_with_duplicate_keys(tags, lambda tag: shiftright(tag, _START_BITS)),
            spelled_out,
        )
        repeated = _items_with_duplicate_keys(
            suspects, lambda suspect: suspect["text"]
        )["start"]
        places = flatten(
            transform(repeated, lambda start: sequence(start, start + WINDOW_WORDS - 1))
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), size(array_distinct(places))
        ).otherwise(0)

    hashes = transform(
        sequence(lit(0), size(words) - WINDOW_WORDS),
        lambda start: xxhash64(*window(start)),
    )
    return when(size(words) > WINDOW_WORDS, let(hashes, covered)).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items that share their key with another. Sorting the items must bring equal keys together."""

    def among(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return (key(item) == key(get(ordered, place - 1))) | (
                key(item) == key(get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(items), among)


def _assess(
    docs: DataFrame, limits: QualityThresholds, key: str, text: str, host: str
) -> DataFrame:
    rows = wrap_rows(docs, host=xxhash64(host), **row_key(text, key, host))
    original = col("row")[text]
    lines = materialize(_hash_lines(rows, original), "lines")
    removals = (
        lookup_join(
            lines,
            _find_boilerplate_lines(lines, limits),
            ["host", "line_hash"],
            "left_semi",
        )
        .distinct()
        .groupBy(*ROW_KEY)
        .agg(collect_list("line_no").alias("removed"))
    )
    # Written down, the removals join like any table, so a row that repeats very often can be split among tasks.
    removals = materialize(removals, "removals")
    measured = _with_statistics(rows, coalesce(original, lit("")))

    words = col("n_words")
    removed = col("removed")
    removed_words = (
        when(removed.isNull(), 0)
        .otherwise(_count_words_in_lines(col("line_words"), removed))
        .cast("long")
    )
    left = words - removed_words
    failed = (words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * words
    )
    depleted = removed.isNotNull() & (
        (left < limits.min_words) | (100 * left < limits.min_left_percent * words)
    )
    return measured.join(removals.hint("shuffle_hash"), ROW_KEY, "left").withColumns(
        {
            "base_failed": failed,
            "depleted": depleted,
            "kept": ~failed & ~depleted,
            "removed_lines": coalesce(array_size(removed), lit(0)).cast("long"),
            "removed_words": removed_words,
            "clean_text": when(removed.isNull(), original).otherwise(
                _remove_lines(original, removed)
            ),
        }
    )


def _hash_lines(rows: DataFrame, text: Column) -> DataFrame:
    lines = rows.select(
        "host", *ROW_KEY, posexplode(split(text, "\n")).alias("line_no", "line")
    )
    return lines.filter(col("line").rlike(r"\p{L}")).select(
        "host",
        *ROW_KEY,
        "line_no",
        xxhash64(regexp_replace(lower("line"), _NON_LETTER_PATTERN, "")).alias(
            "line_hash"
        ),
    )


def _find_boilerplate_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """The lines of each host that are above its limit. Both counts are summed in parts, so a host may be huge."""
    # A host cannot have more repeated lines than this, so hot hosts are found without counting every line again.
    most_repeated = (count("*") / max(1, limits.line_floor)).alias("most_repeated")
    host_sizes = lines.groupBy("host").agg(
        count_distinct("text_hash").alias("host_documents"), most_repeated
    )
    repeated = (
        lines.groupBy("host", "line_hash")
        .agg(count_distinct("text_hash").alias("documents"))
        .filter(col("documents") > limits.line_floor)
    )
    limit = least(limits.line_share * col("host_documents"), lit(limits.line_ceiling))
    sized = salted_join(
        repeated, materialize(host_sizes, "hosts"), ["host"], weight="most_repeated"
    )
    return sized.filter(col("documents") > limit).select("host", "line_hash")


def _count_words_in_lines(line_words: Column, numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda total, number: total + line_words[number])


def _remove_lines(text: Column, numbers: Column) -> Column:
    def others(lines: Column) -> Column:
        left = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return transform(left, lambda number: lines[number])

    return array_join(let(split(text, "\n"), others), "\n")
