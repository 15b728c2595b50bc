"""Test text quality statistics and per-host boilerplate removal."""

from __future__ import annotations

import random
import re

from martforge.functions.units import BYTES_PER_MIB
from martforge.llm import queries
from martforge.llm.quality import (
    STATISTICS,
    QualityThresholds,
    assess_quality,
    filter_by_quality,
)
from martforge.sources.event_log import logging_events
from martforge.sources.tables import create_small_table
from martforge.statements import load_sql
from martforge.telemetry.log_records import log_totals
from tests.comparison import assert_matches_sql, get_physical_plan, collect_rows
from tests.llm.corpora import (
    write_table,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def test_full_table_matches_sql_without_python_udfs(spark, medium_dir):
    report = queries.quality_report(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report))
    assert_matches_sql(report, load_sql("llm", "quality_report"), medium_dir)


def test_edge_case_texts_match_sql(spark, tmp_path, as_if_large):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "B ",
        "é😀 ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "#<",
        "7 ",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(300)),
    ]
    data_dir = write_table(create_documents_df(spark, texts), tmp_path, "documents")
    assert_matches_sql(
        queries.quality_report(spark, data_dir),
        load_sql("llm", "quality_report"),
        data_dir,
    )


def test_statistics_match_hand_computed_values(spark):
    expected = {
        "a b c d e x a b c d e y": (12, 12, 0, 0, 10),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "<é😀>\n \n<é😀>\n \n<é😀> ": (3, 12, 6, 1, 0),
        "x " * 200_000: (200_000, 200_000, 0, 0, 200_000),
        None: (0, 0, 0, 0, 0),
    }
    actual = (
        assess_quality(create_documents_df(spark, expected))
        .select("text", *STATISTICS)
        .collect()
    )
    assert {row.text: row[1:] for row in actual} == expected


def test_partial_hash_collisions_do_not_count_as_repeated_ngrams(spark):
    # With this many distinct n-grams, about ten pairs collide on 32 bits of their hashes.
    text = " ".join(f"w{number}" for number in [*range(300_000), *range(5)])
    assert (
        assess_quality(create_documents_df(spark, [text]))
        .select("n_repeat_words")
        .first()[0]
        == 10
    )


def test_filter_computes_only_required_statistics(spark):
    docs = create_documents_df(spark, [generate_text(0, 20)])
    assert "regexp_replace" in get_physical_plan(assess_quality(docs))
    assert "regexp_replace" not in get_physical_plan(filter_by_quality(docs))


def test_selecting_only_verdicts_does_not_shuffle_text(spark, tmp_path, as_if_large):
    texts = [f"Home page\n{generate_text(seed, 5000)}" for seed in range(20)]
    docs = spark.read.parquet(
        f"{write_table(create_documents_df(spark, texts), tmp_path, 'documents')}/documents.parquet"
    )
    with logging_events(spark, str(tmp_path / "log")):
        verdicts = collect_rows(
            assess_quality(docs).select("doc_id", "kept", "removed_words")
        )
    assert sorted(verdicts) == [(doc_id, True, 2) for doc_id in range(20)]
    shuffle_bytes = (
        log_totals(spark, str(tmp_path / "log")).first().shuffle_write_mb
        * BYTES_PER_MIB
    )
    assert 0 < shuffle_bytes < sum(map(len, texts)) / 10


def test_shuffled_line_counts_are_read_once(spark, tmp_path):
    docs = create_documents_df(
        spark,
        ["Menu\n" + generate_text(seed, 2000).replace(" ", "\n") for seed in range(5)],
    )
    with logging_events(spark, str(tmp_path)):
        assess_quality(docs)
    totals = log_totals(spark, str(tmp_path)).first()
    assert totals.shuffle_read_mb == totals.shuffle_write_mb > 0


def test_removed_word_count_matches_removed_lines(spark):
    # The menu variants have the same letters but different word counts. Lines without letters separate them.
    menus = [
        "Homepage",
        "Home page",
        " home\tpage 1 \r",
        "HOME - page - 22",
        "H o m e page 3",
    ]
    rows = [
        (7, f"\n \n{menu}\n1 2\n{generate_text(seed, 30)}\n\n{menu}\n", None)
        for seed, menu in enumerate(menus)
    ]
    rows += [
        rows[0],
        (None, rows[1][1], None),
        (7, None, None),
        (7, "", None),
        (7, "\n\n", None),
    ]
    result = assess_quality(create_small_table(spark, rows, SCHEMA)).select(
        "n_words", "removed_lines", "removed_words"
    )
    assert sorted(collect_rows(result)) == [(0, 0, 0)] * 3 + [
        (32 + n_removed, 2, n_removed) for n_removed in (2, 2, 4, 4, 6, 10, 12)
    ]


def test_boilerplate_removal_is_per_host_and_can_leave_document_too_short(spark):
    footer = "Copyright {} by the made-up shop, which has all the very best offers!"
    bodies = [generate_text(seed, 30) for seed in range(6)] + ["two words"]
    rows = [
        (doc_id, f"{body}\n\n{footer.format(2000 + doc_id)}\n--", "shop")
        for doc_id, body in enumerate(bodies)
    ]
    rows += [(10, rows[0][1], "blog"), (11, rows[0][1].upper(), "shop")]
    result = collect_by_id(assess_quality(create_small_table(spark, rows, SCHEMA)))
    assert [result[doc_id].clean_text for doc_id in range(7)] == [
        f"{body}\n\n--" for body in bodies
    ]
    assert (
        result[10].clean_text,
        result[10].removed_lines,
        result[11].removed_lines,
    ) == (rows[0][1], 0, 1)
    assert [
        (doc_id, row.depleted, row.base_failed)
        for doc_id, row in result.items()
        if not row.kept
    ] == [(6, True, False)]


def test_boilerplate_threshold_scales_with_host_size_up_to_ceiling(spark):
    hosts = {"small": (10, 5), "middle": (60, 5), "large": (200, 9)}
    rows = [
        (None, generate_text(seed, 20) + "\nHome" * (seed < n_docs_with_line), host)
        for host, (n_docs, n_docs_with_line) in hosts.items()
        for seed in range(n_docs)
    ]
    result = assess_quality(
        create_small_table(spark, rows, SCHEMA),
        QualityThresholds(line_share=0.1, line_ceiling=8),
    )
    assert dict(result.groupBy("source").sum("removed_lines").collect()) == {
        "small": 5,
        "middle": 0,
        "large": 9,
    }


def test_handles_duplicates_and_edge_case_rows(spark):
    duplicate_text = generate_text(99, 30)
    rows = [(doc_id, duplicate_text, "shop") for doc_id in range(20)] + [
        (1, None, None),
        (2, "", None),
    ]
    rows += [
        (None, f"Menu\n{generate_text(seed, 30)}\nMenu", None) for seed in range(5)
    ] * 2
    docs = with_conflicting_columns(create_small_table(spark, rows, SCHEMA))
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted((row.text, row.kept) for row in filtered_df.collect()) == sorted(
        (text, "mine")
        for text in [duplicate_text] * 20
        + [generate_text(seed, 30) for seed in range(5)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_documents_df(spark, [])).collect() == []
