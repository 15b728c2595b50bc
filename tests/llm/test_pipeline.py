"""Test the pipeline from raw documents to packed sequences, running each stage on the previous stage's output."""

from __future__ import annotations

import pytest

import corpus_pipeline
from martforge.sources.scratch import materialize
from martforge.sources.tables import create_small_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    write_table,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import reference_token_ids


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 60, "aa" if doc_id % 2 else "bb")
        for doc_id in range(30)
    } | {31: generate_text(31, 30_000)}
    rows = [
        (doc_id, f"{text}\nBack to top", "aa" if doc_id % 2 else "bb", "site", None)
        for doc_id, text in clean_texts.items()
    ]
    # This token is a dummy value, not a real credential.
    secret_text, redacted_text = (
        f"{generate_text(50, 60)} token={value}"
        for value in ("madeup123456", "[REDACTED]")
    )
    edge_cases = {
        40: None,
        41: "",
        42: "12 34",
        43: generate_text(43, 3),
        44: "kati moru " * 30,
        45: replace_random_words(clean_texts[1], 1, 0),
    }
    edge_cases |= {46: clean_texts[2], 47: secret_text, None: generate_text(51, 60)}
    rows += [
        (doc_id, text, None, None, 0) for doc_id, text in edge_cases.items()
    ] + rows[:1]
    docs = with_conflicting_columns(create_small_table(spark, rows, DOCUMENT_SCHEMA))

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    dropped_ids = {}
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids[name] = {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in filtered_df.collect()
        }
        docs = filtered_df
    assert list(dropped_ids.values()) == [{40, 41, 42}, {43, 44}, {45, 46}, set()]

    expected = clean_texts | {47: redacted_text, None: edge_cases[None]}
    assert docs.count() == len(expected)
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    token_counts = dict(
        pack(spark, docs, str(tmp_path)).groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        doc_id: len(reference_token_ids(text)) + 1 for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [None, 1, 1]),
        ("quality_rules", [None, 1, 1]),
        ("near_dedup", [None, 1, 2, 3]),
        ("secret_scan", [None, 1, 1, 2, 3]),
        ("packing", [None, 1, 1, 2, 3]),
    ],
)
def test_standalone_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, tmp_path, name, ids
):
    texts = [
        (None, generate_text(0, 20)),
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        create_small_table(
            spark, [(*row, None, None, None) for row in texts], DOCUMENT_SCHEMA
        )
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert (
        sorted((row.doc_id for row in result.collect()), key=lambda doc_id: doc_id or 0)
        == ids
    )


def test_full_run_keeps_most_documents_and_removes_duplicates(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()}
    assert (
        0.8 * len(texts)
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_table(create_documents_df(spark, []), tmp_path, "documents")
        ).collect()
        == []
    )
