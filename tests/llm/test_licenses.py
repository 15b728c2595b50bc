"""Test exact and fuzzy matching of license notices. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from martforge.llm import queries
from martforge.llm.licenses import LicenseNotice, find_notices
from martforge.llm.tables import read_corpus_table
from tests.llm.corpora import (
    write_table,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

BASE_LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_report_matches_naive_phrase_search(spark, medium_dir, tmp_path):
    edge_cases = [
        None,
        "",
        "MIT_License;mit\n\nLICENSE",
        "émit license, mit licenseé, permit license",
        "Apache licenses",
    ]
    texts = edge_cases + [
        row.text for row in read_corpus_table(spark, medium_dir, "documents").collect()
    ]
    report = collect_by_id(
        queries.license_report(
            spark, write_table(create_documents_df(spark, texts), tmp_path, "documents")
        )
    )
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            i: BASE_LICENSE_PHRASES[p]
            for i in range(len(words))
            for p in BASE_LICENSE_PHRASES
            if tuple(words[i : i + len(p)]) == p
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        assert report[doc_id][1:6] == (
            len(words),
            len(matches),
            *match_bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(report[doc_id].labels.split(","))
        assert (
            (0 < report[doc_id].score <= 1)
            if report[doc_id].labels
            else report[doc_id].score == 0
        )


def test_seeded_search_matches_brute_force_edit_distance(spark):
    phrase = "general public license"
    rng = random.Random(0)
    texts = []
    for _ in range(300):
        chars = list(phrase)
        for _ in range(rng.randint(0, 4)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "x", "e", " ", "é"]
            )
        texts.append(f"under a {''.join(chars)} v 3")
    for row in find_notices(
        create_documents_df(spark, texts), [LicenseNotice("gpl", phrase)]
    ).collect():
        words = row.text.split()
        min_distance = min(
            edit_distance(" ".join(words[i:j]), phrase)
            for j in range(len(words) + 1)
            for i in range(j)
        )
        assert [match.edits for match in row.notices] == (
            [min_distance] if min_distance <= 2 else []
        ), row.text


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 é -- the Apache   Licence, v2;\nALL RIGHTS RESERVD."
    (row,) = find_notices(create_documents_df(spark, [text])).collect()
    assert [
        (match.label, text[match.start : match.end], match.word, match.edits)
        for match in row.notices
    ] == [
        ("apache", "Apache   Licence", 3, 1),
        ("all-rights-reserved", "ALL RIGHTS RESERVD", 6, 1),
    ]


def test_acronyms_require_exact_match(spark):
    rows = find_notices(
        create_documents_df(
            spark, ["an IT license", "a 64-bit license", "the MIT licence"]
        )
    ).collect()
    assert [[match.label for match in row.notices] for row in rows] == [[], [], ["mit"]]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [None, "", f"{generate_text(0, 700_000)} BSD license"]
        )
    )
    rows = find_notices(docs.union(docs)).drop("text").collect()
    assert [
        (row.n_words, [match.word for match in row.notices], row.row) for row in rows
    ] == [
        (0, [], "mine"),
        (0, [], "mine"),
        (700_002, [700_000], "mine"),
    ] * 2
    assert find_notices(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("notices", [[], [LicenseNotice("none", "--")]])
def test_rejects_empty_notice_list_or_phrase_without_words(spark, notices):
    with pytest.raises(ValueError, match="notice"):
        find_notices(create_documents_df(spark, []), notices)
