"""Test the GRU network and the language identification built on it."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from martforge.llm import gru, queries
from martforge.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    detect_language_spans,
)
from martforge.llm.tables import read_corpus_table
from martforge.sources.tables import create_small_table
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

FAST_TRAINING_CONFIG = TrainingConfig(steps=60, steps_per_language=0, max_excerpts=90)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    invalid_rows = [(None, "aa"), ("12 34", "digits"), (generate_text(0, 9), None)]
    return create_small_table(spark, rows + invalid_rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING_CONFIG)


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.Network.untrained(3, 4, rng))
    )
    sequences = rng.integers(97, 101, (7, 5))
    labels = rng.integers(3, size=(7, 5))
    sequences[5:, 0] = gru.PAD

    def compute_loss() -> float:
        true_label_probs = np.take_along_axis(
            gru.predict_label_probabilities(network, sequences), labels[:, None], axis=1
        )[:, 0]
        return -np.log(true_label_probs[sequences != gru.PAD]).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, sequences, labels), strict=True
    ):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weights += delta


def test_prediction_ignores_padding_and_uses_bidirectional_context():
    network = gru.Network.untrained(2, 4, np.random.default_rng(0))

    def predict_middle(*sequence: int) -> float:
        return gru.predict_label_probabilities(network, np.array(sequence)[:, None])[
            len(sequence) // 2, 0, 0
        ]

    assert predict_middle(gru.PAD, 1, 2, 3, gru.PAD) == pytest.approx(
        predict_middle(1, 2, 3)
    )
    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)


def test_context_affects_predictions_but_is_excluded_from_output():
    rng = np.random.default_rng(0)
    network = gru.Network.untrained(3, 4, rng)
    sequences = rng.integers(256, size=(12, 5))
    inner_probs = gru.predict_label_probabilities(network, sequences, context=3)
    assert inner_probs == pytest.approx(
        gru.predict_label_probabilities(network, sequences)[3:-3]
    )
    assert inner_probs != pytest.approx(
        gru.predict_label_probabilities(network, sequences[3:-3])
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    true_labels = dict(
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = collect_by_id(queries.language_predictions(spark, medium_dir))
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[doc_id]
                for doc_id, row in predictions.items()
                if row.held_out
            ]
        )
        > 0.96
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_training_ignores_row_order_duplicates_and_invalid_rows(labelled, model):
    retrained = fit_language_model(
        labelled.union(labelled).repartition(5), FAST_TRAINING_CONFIG
    )
    assert retrained.languages == model.languages == ("aa", "bb", "cc")
    assert all(map(np.array_equal, retrained.network, model.network))


def test_prediction_uses_full_text(spark, model):
    (row,) = identify_languages(
        create_documents_df(
            spark, [f"{generate_text(1, 3000)} {generate_text(2, 40_000, 'bb')}"]
        ),
        model,
    ).collect()
    assert row.lang_pred == "bb"
    assert 0.03 < row.lang_probabilities["aa"] < 0.15


def test_spans_cover_text_and_locate_language_boundary(spark, model):
    first = generate_text(100, 80, "cc")
    second = generate_text(101, 80, "bb")
    rows = collect_by_id(
        detect_language_spans(
            create_documents_df(spark, [f"{first} {second}", "", None]), model
        )
    )
    spans = rows[0].lang_spans
    assert [span.start for span in spans] == [0, *(span.end for span in spans[:-1])]
    assert (spans[0].lang, spans[-1].lang, spans[-1].end) == (
        "cc",
        "bb",
        len(rows[0].text),
    )
    assert abs(spans[0].end - len(first)) < 12
    assert rows[1].lang_spans == rows[2].lang_spans == []


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                None,
                "",
                " 12 ?!",
                generate_text(7, 9, "cc"),
                generate_text(8, 9, "bb").upper(),
            ],
        )
    )
    rows = identify_languages(docs.union(docs), model).collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "cc", "bb"] * 2
    assert [(row.score, row.lang_probabilities, row["a.b"]) for row in rows[:3]] == [
        (0.0, None, "mine")
    ] * 3
    assert filter_by_language_score(docs, model).collect() == docs.collect()[3:]


def test_filter_drops_document_mixing_all_languages(spark, model):
    mixed_text = " ".join(
        [generate_text(1, 120), generate_text(2, 100, "bb"), generate_text(3, 62, "cc")]
    )
    assert [
        row.doc_id
        for row in filter_by_language_score(
            create_documents_df(spark, [mixed_text, generate_text(4, 50)]), model
        ).collect()
    ] == [1]


def test_predicts_undetermined_without_training_data(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, ["some words", None])
    untrained_model = fit_language_model(empty_df, FAST_TRAINING_CONFIG)
    assert identify_languages(empty_df, untrained_model).count() == 0
    assert [
        (row.lang_pred, row.score)
        for row in identify_languages(docs, untrained_model).collect()
    ] == [("und", 0.0)] * 2
    assert [
        row.doc_id for row in filter_by_language_score(docs, untrained_model).collect()
    ] == [0]
