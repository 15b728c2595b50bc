"""Fuzzy matching of short license notices, tolerant of misspellings.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. A single
Aho-Corasick pass finds all seeds, so the slow fuzzy matcher only runs on a small window around each hit.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martforge.llm.frames import unwrap_rows, wrap_rows
from martforge.llm.workers import make_text_udf

CHARS_PER_EDIT = 10
MAX_EDITS = 3


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license. ``intact`` lists words that must match exactly to preserve the meaning."""

    label: str
    phrase: str
    intact: str = ""


# Identifying phrases from the texts and standard headers of common licenses.
LICENSE_NOTICES = (
    LicenseNotice("mit", "mit license", intact="mit"),
    LicenseNotice("mit", "permission is hereby granted free of charge"),
    LicenseNotice("apache", "apache license"),
    LicenseNotice("apache", "apache software license"),
    LicenseNotice("gpl", "general public license"),
    LicenseNotice("gpl", "gnu gpl"),
    LicenseNotice("lgpl", "lesser general public license"),
    LicenseNotice("agpl", "affero general public license"),
    LicenseNotice("bsd", "bsd license", intact="bsd"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms"),
    LicenseNotice("isc", "isc license", intact="isc"),
    LicenseNotice("mpl", "mozilla public license"),
    LicenseNotice("epl", "eclipse public license"),
    LicenseNotice("unlicense", "free and unencumbered software"),
    LicenseNotice("cc0", "cc0 1.0"),
    LicenseNotice("cc", "creative commons"),
    LicenseNotice("cc-by", "cc by 4.0"),
    LicenseNotice("cc-by", "cc by 3.0"),
    LicenseNotice("cc-by-sa", "cc by-sa"),
    LicenseNotice("cc-by-sa", "attribution-sharealike"),
    LicenseNotice("cc-by-nc", "cc by-nc"),
    LicenseNotice("cc-by-nc", "attribution-noncommercial"),
    LicenseNotice("cc-by-nd", "cc by-nd"),
    LicenseNotice("cc-by-nd", "attribution-noderivatives"),
    LicenseNotice("all-rights-reserved", "all rights reserved"),
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "word": pa.int64(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def find_notices(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    text: str = "text",
) -> DataFrame:
    """Scan each full text and add ``n_words`` and the list of matched ``notices``, without a shuffle.

    Words are runs of digits, ASCII letters and non-ASCII characters; ASCII case and separators between words are
    ignored. A sequence of whole words matches a notice if it needs at most one edit per ``CHARS_PER_EDIT``
    characters, capped at ``MAX_EDITS``. Each match has a ``label`` and ``phrase``, ``start`` and ``end`` offsets in
    code points of the original text, the index of its first ``word``, its ``edits`` and its ``similarity``. When
    matches of the same notice overlap, the one with the fewest edits is kept, and ties go to the earliest.

    Null or empty text yields no words and no notices. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. Other columns pass through, including nulls, unless an output column has
    the same name.
    """
    scan_udf = make_text_udf(
        docs.sparkSession, _NoticeScanner(notices).scan, _SCAN_RESULT_TYPE
    )
    return unwrap_rows(
        wrap_rows(docs, scan=scan_udf(text)),
        n_words=col("scan.n_words"),
        notices=col("scan.notices"),
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_BYTE_NORMALIZATION_TABLE).split()


class _NoticePattern:
    """Fuzzy matcher for one notice. Expects normalized text: case-folded words with a single space on each side."""

    def __init__(self, notice: LicenseNotice) -> None:
        self.notice = notice
        self.folded = b" ".join(_tokenize(notice.phrase)).decode()
        if not self.folded:
            raise ValueError(f"the notice {notice.phrase!r} has no words")
        self._max_edits = min(MAX_EDITS, len(self.folded) // CHARS_PER_EDIT)
        self._intact = [f" {word.decode()} " for word in _tokenize(notice.intact)]
        self._matchers = [
            regex.compile(f" (?:{regex.escape(self.folded)}){{e<={edits}}} ")
            for edits in range(self._max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Yield ``(offset, seed)`` pairs. Every match contains at least one seed verbatim."""
        n_seeds = self._max_edits + 1
        for start, end in pairwise(
            len(self.folded) * i // n_seeds for i in range(n_seeds + 1)
        ):
            yield start, self.folded[start:end]

    def matches(
        self, normalized_text: str, candidates: set[int]
    ) -> list[tuple[int, int, int]]:
        """Return ``(start, end, edits)`` for the non-overlapping matches that start near the candidate positions."""
        best_matches: list[tuple[int, int, int]] = []
        for start, end, edits in sorted(
            {self._verify(normalized_text, position) for position in candidates}
            - {None}
        ):
            if not best_matches or start >= best_matches[-1][1]:
                best_matches.append((start, end, edits))
            elif edits < best_matches[-1][2]:
                best_matches[-1] = (start, end, edits)
        return best_matches

    def _verify(
        self, normalized_text: str, position: int
    ) -> tuple[int, int, int] | None:
        for edits, matcher in enumerate(self._matchers):
            match = matcher.search(
                normalized_text,
                max(0, position - edits - 1),
                position + len(self.folded) + edits + 1,
            )
            if match and all(word in match[0] for word in self._intact):
                return match.start() + 1, match.end() - 1, edits
        return None


class _NoticeScanner:
    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        if not notices:
            raise ValueError("there is no notice to look for")
        self._patterns = [_NoticePattern(notice) for notice in notices]
        self._seeds = ahocorasick.Automaton()
        for pattern_index, pattern in enumerate(self._patterns):
            for offset, seed in pattern.seeds():
                self._seeds.add_word(
                    seed,
                    [
                        *self._seeds.get(seed, []),
                        (pattern_index, offset + len(seed) - 1),
                    ],
                )
        self._seeds.make_automaton()

    def scan(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._scan_text(text) for text in texts.to_pylist()], _SCAN_RESULT_TYPE
        )

    def _scan_text(self, text: str) -> tuple[int, list[tuple]]:
        words = _tokenize(text)
        normalized_text = f" {b' '.join(words).decode()} "
        candidates: dict[int, set[int]] = {}
        for seed_end, pattern_offsets in self._seeds.iter(normalized_text):
            for pattern_index, end_offset in pattern_offsets:
                candidates.setdefault(pattern_index, set()).add(seed_end - end_offset)
        matches = sorted(
            (*match, pattern_index)
            for pattern_index, positions in candidates.items()
            for match in self._patterns[pattern_index].matches(
                normalized_text, positions
            )
        )
        return len(words), list(self._in_original(text, matches)) if matches else []

    def _in_original(
        self, text: str, matches: list[tuple[int, int, int, int]]
    ) -> Iterator[tuple]:
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        space_offsets = list(
            accumulate((end - start + 1 for start, end in spans), initial=0)
        )
        for start, end, edits, pattern_index in matches:
            pattern = self._patterns[pattern_index]
            first = bisect_right(space_offsets, start) - 1
            last = bisect_right(space_offsets, end - 2) - 1
            similarity = 1 - edits / len(pattern.folded)
            yield pattern.notice.label, pattern.notice.phrase, spans[first][0], spans[
                last
            ][1], first, edits, similarity
