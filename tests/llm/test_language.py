"""Test language identification against a reference naive Bayes implementation and on held-out documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from fleetlake.llm import queries
from fleetlake.llm.language import NGrams, identify_languages, train_language_model
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df
from tests.support import assert_same_rows

EXAMPLES = [
    (1, "The cat sat there.", "en"),
    (2, "the other one", "en"),
    (3, "Die Katze saß dort!", "de"),
]


def extract_ngrams(text: str) -> list[str]:
    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return [
        normalized[start : start + size]
        for size in range(1, 5)
        for start in range(len(normalized) - size + 1)
    ]


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(spark):
    model = train_language_model(
        make_documents_df(spark, [*EXAMPLES, (4, "ignored", None), (5, None, "fr")])
    )
    expected = []
    for doc_id, text in enumerate(["t", "sa", "Kat 9", "o-e"]):
        scores = {}
        for language in ("de", "en"):
            texts = [row[1] for row in EXAMPLES if row[2] == language]
            counts = Counter(
                ngram for example in texts for ngram in extract_ngrams(example)
            )
            smoothed_total = counts.total() + 0.1 * NGrams().buckets
            scores[language] = len(texts) * math.prod(
                (counts[ngram] + 0.1) / smoothed_total for ngram in extract_ngrams(text)
            )
        expected.append(
            (
                doc_id,
                text,
                max(scores, key=scores.get),
                max(scores.values()) / sum(scores.values()),
            )
        )
    predictions = collect_by_doc_id(
        identify_languages(
            make_documents_df(spark, [row[:2] for row in expected]), model
        )
    )
    assert [predictions[row[0]][1:] for row in expected] == [
        (row[2], pytest.approx(row[3], abs=1e-4)) for row in expected
    ]


def test_texts_without_letters_are_undetermined_and_null_or_duplicate_ids_are_kept(
    spark,
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "the"), (3, "x")]
    predictions = identify_languages(
        make_documents_df(spark, rows),
        train_language_model(make_documents_df(spark, EXAMPLES)),
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        0,
        1,
        2,
        4,
        5,
    }


def test_breaks_language_ties_alphabetically(spark):
    same_text_df = make_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    assert_same_rows(
        identify_languages(same_text_df, train_language_model(same_text_df)),
        [(1, "a", 0.5), (2, "a", 0.5)],
    )


def test_handles_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
    assert_same_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), model),
        [(1, "und", 0.0)],
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 256 languages"):
        train_language_model(
            make_documents_df(
                spark, [(doc_id, "a", str(doc_id)) for doc_id in range(257)]
            )
        )


def test_held_out_accuracy(spark, export):
    predictions_df = queries.language_id(spark, export).join(
        queries.read_table(spark, export, "documents"), "doc_id"
    )
    row_count, accuracy = (
        predictions_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang_pred = lang))")
        .first()
    )
    assert row_count > 200 and accuracy >= 0.97
