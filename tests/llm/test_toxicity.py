"""Tests for toxicity classification on held-out texts and for threshold calibration."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import queries
from fleetlake.llm.text_cnn import CnnSettings, TextCnn, Words
from fleetlake.llm.toxicity import (
    calibrate_thresholds,
    classify_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
)
from tests.support import assert_same_rows, frame


def test_wider_filters_learn_word_order():
    rng, labels = Random(0), np.arange(1000) % 2
    filler = generate_words(rng, 30)
    phrases = ("fool you", "you fool")
    texts = [
        " ".join([*rng.choices(filler, k=4), phrases[label], *rng.choices(filler, k=4)])
        for label in labels
    ]
    model = TextCnn()
    model.fit(Words.of(pa.array(texts[:800])), labels[:800])
    assert (
        (model.probabilities(Words.of(pa.array(texts[800:]))) >= 0.5) == labels[800:]
    ).mean() >= 0.98


def test_scores_full_texts_independently_including_edge_cases(spark):
    rng = Random(0)
    filler = generate_words(rng, 200)

    def make_text(*extra_words: str, length: int = 30) -> str:
        return " ".join([*rng.choices(filler, k=length), *extra_words])

    # The insults are made up for this test.
    examples = [
        (
            n,
            make_text(f"grumbl{rng.choice('aeiou')}") if n % 4 == 0 else make_text(),
            "en",
        )
        for n in range(100, 500)
    ]
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [
            *((n, int(n % 4 == 0)) for n in range(100, 500)),
            (100, 0),
            (101, None),
            (None, 1),
        ],
    )
    toxic_rows = [
        (50, make_text("GRUMBLY!", length=100_000), None),
        (51, make_text("“grumbla”"), "xx"),
    ]
    rows = [
        *examples,
        *toxic_rows,
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_text()),
        examples[1],
    ]
    documents_df = make_documents_df(spark, rows)
    model = train_toxicity_model(
        documents_df, labels_df, CnnSettings(steps=200), rows_per_label=150
    )
    predictions = classify_toxicity(documents_df, labels_df, model).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.rejected} == {
        50,
        51,
        *range(100, 500, 4),
    }
    unbatched_scores = {
        row[0]: model.probabilities(Words.of(pa.array([row[1] or ""])))[0]
        for row in rows
    }
    assert {row.doc_id: row.score for row in predictions} == pytest.approx(
        unbatched_scores, abs=1e-5
    )


def test_selects_best_threshold_closest_to_default_per_language(spark):
    cases = [
        ("high", 0.7, 0),
        ("high", 0.9, 1),
        ("low", 0.1, 0),
        ("low", 0.305, 1),
        ("fine", 0.1, 0),
        ("fine", 1.0, 1),
    ]
    rows = list(enumerate([*cases * 10, ("rare", 0.95, 0), (None, 0.2, 1)]))
    scores_df = frame(
        spark,
        {"doc_id": "bigint", "lang": "string", "score": "double"},
        [(n, *row) for n, row in rows],
    )
    thresholds_df = calibrate_thresholds(
        scores_df, frame(spark, LABEL_SCHEMA, [(n, row[2]) for n, row in rows])
    )
    assert_same_rows(
        thresholds_df, [("high", 0.71), ("low", 0.3), ("fine", 0.5), ("rare", 0.5)]
    )


def test_rejects_nothing_without_toxic_labels(spark):
    assert classify_toxicity(
        make_documents_df(spark, []), frame(spark, LABEL_SCHEMA, [(1, 1)])
    ).isEmpty()
    predictions_df = classify_toxicity(
        make_documents_df(spark, [(1, "text"), (2, None)]),
        frame(spark, LABEL_SCHEMA, []),
    )
    assert_same_rows(
        predictions_df.select("doc_id", "rejected"), [(1, False), (2, False)]
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels_df = queries.read_table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = predictions_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives >= 0.9
        and true_positives / actual_positives >= 0.9
    )
