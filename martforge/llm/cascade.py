"""A Bloom filter cascade: exact membership over a known universe of keys, as a plain column expression.

The first level holds the listed keys, the second the other keys of the universe that pass the first, the
third the listed keys that pass the second, and so on until none is left (Larisch et al., "CRLite", 2017).
The first level that turns a key away decides. Only built-in functions build and read the levels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    col,
    explode,
    floor,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    split,
    when,
    xxhash64,
)

from martforge.llm.frames import let
from martforge.sources.scratch import materialize_with_metrics

# A level with this many hash functions lets one stranger in 2 ** LEVEL_HASHES pass.
HASHES_PER_LEVEL = 6

_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilterLevel:
    """One Bloom filter. ``seed`` makes its mistakes independent of those of other levels."""

    seed: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, count: int, seed: int, hashes: int
    ) -> BloomFilterLevel:
        """Fill a filter with the ``count`` values of the column ``key``, so that about half its bits are set."""
        size = math.ceil(count * hashes / math.log(2) / _WORD_BITS)
        draws = keys.select("key", explode(sequence(lit(1), lit(hashes))).alias("draw"))
        word, bit = _word_and_bit(_bit_position(col("key"), seed, col("draw"), size))
        mask = call_function("shiftleft", lit(1).cast("long"), bit)
        filled = dict(draws.groupBy(word).agg(bit_or(mask)).collect())
        return cls(seed, hashes, tuple(filled.get(number, 0) for number in range(size)))

    def admits(self, key: Column) -> Column:
        """True for every key that was put in, and for a few others."""
        # One text is much cheaper to hand to the JVM than as many literals, and is folded into a constant.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_set(position: Column) -> Column:
            word, bit = _word_and_bit(position)
            return getbit(words[word], bit) == 1

        draws = sequence(lit(1), lit(self.hashes))
        return forall(
            draws,
            lambda draw: let(
                _bit_position(key, self.seed, draw, len(self.words)), is_set
            ),
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    """The levels, of which the first, third and so on hold listed keys."""

    levels: tuple[BloomFilterLevel, ...]

    def contains(self, key: Column) -> Column:
        """Whether a key is listed. Exact for listed keys and for the universe that the cascade was built over."""
        answer = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            answer = when(level.admits(key), answer).otherwise(depth % 2 == 1)
        return answer


def build_cascade(
    listed: DataFrame, universe: DataFrame, universe_size: int
) -> BloomFilterCascade:
    """Tell the ``listed`` keys from all others of the ``universe``. Both have a column ``key`` and may repeat it.

    The universe is scanned once. ``universe_size`` is an upper estimate of its keys, from which the first level
    is sized to let about as many strangers pass as there are listed keys. So nothing else grows with the
    universe, and a listed key takes about ``1.44 * log2(universe_size / listed keys) + 9`` bits.
    """
    held, measured = materialize_with_metrics(
        listed.select("key").distinct(), "cascade"
    )
    others = universe.select("key")
    hashes = max(
        1, math.ceil(math.log2(max(1, universe_size) / max(1, measured["rows"])))
    )
    levels: list[BloomFilterLevel] = []
    while measured["rows"]:
        levels.append(BloomFilterLevel.of(held, measured["rows"], len(levels), hashes))
        mistaken, measured = materialize_with_metrics(
            _find_false_positives(levels[-1], held, others), "cascade"
        )
        held, others, hashes = mistaken, held, HASHES_PER_LEVEL
    return BloomFilterCascade(tuple(levels))


def _find_false_positives(
    level: BloomFilterLevel, held: DataFrame, others: DataFrame
) -> DataFrame:
    """The distinct keys among ``others`` that the level admits although they are not ``held`` in it."""
    admitted = others.filter(level.admits(col("key"))).withColumn("is_held", lit(False))
    both = admitted.union(held.withColumn("is_held", lit(True)))
    return (
        both.groupBy("key")
        .agg(bool_or("is_held").alias("is_held"))
        .filter(~col("is_held"))
        .select("key")
    )


def _bit_position(key: Column, seed: int, draw: Column, words: int) -> Column:
    return pmod(xxhash64(lit(seed), draw, key), lit(words * _WORD_BITS))


def _word_and_bit(position: Column) -> tuple[Column, Column]:
    return floor(position / _WORD_BITS).cast("int"), (position % _WORD_BITS).cast("int")
