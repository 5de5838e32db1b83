"""Test that the context-mixing model is a valid probability model and the unigram baseline matches its formula."""

from __future__ import annotations

import io
import math
import re
from collections import Counter
from contextlib import redirect_stdout
from dataclasses import replace
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import lm_scoring, queries, queries_sql
from fleetlake.llm.context_mixing import (
    CountTable,
    Events,
    MixingModel,
    MixingSettings,
    count_contexts,
)
from fleetlake.llm.lm_scoring import (
    count_words,
    score_with_mixing,
    score_with_word_counts,
    train_mixing_model,
)
from fleetlake.llm.texts import Texts
from fleetlake.session import MAX_BROADCAST_ROWS, configured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    fetch_duckdb_rows,
    generate_words,
    add_duplicate_and_null_keys,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows

SETTINGS = MixingSettings()


def make_texts(texts: list[str | None]) -> Texts:
    return Texts.of(pa.array(texts, pa.string())).lower_ascii()


def train_model(
    texts: list[str | None], settings: MixingSettings = SETTINGS
) -> MixingModel:
    events, counts = np.unique(
        settings.events(make_texts(texts))[0], return_counts=True
    )
    return MixingModel(settings, (count_contexts(events, counts, settings),))


def extract_bit_contexts(
    text: str | None, orders: tuple[int, ...]
) -> list[tuple[list[tuple], int]]:
    """Return (contexts, bit) for each bit of the text and its end marker, with one context per order."""
    data = b"\xfe" * 7 + (text or "").encode().lower() + b"\xff"
    return [
        (
            [
                (data[offset - order : offset], f"{data[offset]:08b}"[:bit_index])
                for order in orders
            ],
            data[offset] >> 7 - bit_index & 1,
        )
        for offset in range(7, len(data))
        for bit_index in range(8)
    ]


def compute_reference_code_length(
    text: str | None, counts: Counter, settings: MixingSettings
) -> float:
    """Compute the code length bit by bit in double precision, given the count of each (context, bit) pair."""
    raw_weights = np.array([[1.5], [4], [16]]) ** np.arange(len(settings.orders))
    weights = raw_weights / raw_weights.sum(axis=1, keepdims=True)
    corrections = np.zeros(25)
    code_length = 0
    bit_contexts = extract_bit_contexts(text, settings.orders)
    for block_start in range(0, len(bit_contexts), settings.block_bits):
        gradient, errors, block_inputs = np.zeros_like(weights), np.zeros(25), []
        for contexts, bit in bit_contexts[
            block_start : block_start + settings.block_bits
        ]:
            probability, logits = 0.5, []
            for context in contexts:
                context_count = counts[context, 0] + counts[context, 1]
                probability = min(
                    max(
                        (counts[context, bit] + 2 * probability) / (context_count + 2),
                        3e-5,
                    ),
                    1 - 3e-5,
                )
                logits.append(math.log(probability / (1 - probability)))
            gate, inputs = (
                0 if context_count < 16 else 1 + (abs(logits[-1]) >= 3.5)
            ), np.rint(12 * np.array(logits)) / 12
            mixed_logit = min(max(weights[gate] @ inputs, -12.49), 12.49)
            bucket = int(mixed_logit + 12.5)
            calibrated_probability = 1 / (
                1 + math.exp(-mixed_logit - corrections[bucket])
            )
            code_length -= math.log2(calibrated_probability)
            errors[bucket] += 1 - calibrated_probability
            gradient[gate] += inputs / (1 + math.exp(mixed_logit))
            block_inputs.append((gate, inputs))
        curvature = (
            sum((gradient[gate] @ inputs) ** 2 for gate, inputs in block_inputs) / 4
        )
        weights += (
            min(settings.mixer_rate, np.square(gradient).sum() / max(curvature, 1e-30))
            * gradient
        )
        corrections += (settings.map_rate * (errors - errors[::-1])).clip(-0.5, 0.5)
    return code_length


@pytest.fixture(scope="module")
def sample(spark, export) -> list[str]:
    return list(
        dict.fromkeys(
            text
            for _, text, *_ in collect_sorted_rows(
                queries.read_table(spark, export, "documents")
            )
        )
    )


def test_next_byte_probabilities_sum_to_one(sample):
    class NoEndMarkerSettings(MixingSettings):
        def events(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
            events, bounds = super().events(texts)
            events = np.delete(events, bounds[1:] - 1)
            # Inject the next byte here because a text cannot contain the start and end marker bytes.
            events[texts.bounds[2:] - 1] |= (
                np.arange(256, dtype=np.uint64) << 8 * self.orders[-1]
            )
            return events, texts.bounds

    model = replace(
        train_model(sample[:50]), settings=NoEndMarkerSettings(block_bits=64)
    )
    prefix = sample[60].lower().encode()[:400]
    prefix_bits, *extended_bits = model.code_lengths(
        Texts.of(pa.array([prefix, *[prefix + b"\0"] * 256]))
    )
    assert np.exp2(prefix_bits - np.array(extended_bits)).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_held_out_text_has_shorter_code_length_than_scrambled_text(sample):
    model = train_model(sample[100:], MixingSettings())
    held_out = [text for text in sample[:100] if len(text) > 200]
    scrambled = ["".join(Random(0).sample(text, len(text))) for text in held_out]
    code_lengths = model.code_lengths(make_texts(held_out))
    assert (code_lengths < model.code_lengths(make_texts(scrambled))).all()
    assert code_lengths.sum() / len(make_texts(held_out).data) < 2.6


@pytest.mark.parametrize("rate", ["mixer_rate", "map_rate"])
def test_mixer_and_map_each_adapt_to_out_of_distribution_text(sample, rate):
    model = train_model(sample[:50])
    random_texts = make_texts([" ".join(generate_words(Random(0), 2000))])
    frozen = replace(SETTINGS, mixer_rate=0, map_rate=0)
    adaptive = replace(frozen, **{rate: getattr(SETTINGS, rate)})
    adaptive_bits, frozen_bits = (
        replace(model, settings=settings).code_lengths(random_texts)[0]
        for settings in (adaptive, frozen)
    )
    assert adaptive_bits < 0.95 * frozen_bits


@pytest.mark.parametrize("rate", ["mixer_rate", "map_rate"])
def test_mixer_and_map_each_learn_from_high_confidence_bits(rate):
    # Every bit of this synthetic text follows a frequent context that predicts it with near certainty.
    text = "abcdefgh" * 1000
    model = train_model([text] * 50)
    frozen = replace(SETTINGS, mixer_rate=0, map_rate=0)
    adaptive = replace(frozen, **{rate: getattr(SETTINGS, rate)})
    adaptive_bits, frozen_bits = (
        replace(model, settings=settings).code_lengths(make_texts([text]))[0]
        for settings in (adaptive, frozen)
    )
    assert adaptive_bits < frozen_bits


@pytest.mark.parametrize(
    "settings", [SETTINGS, MixingSettings((0, 2, 7), 24), MixingSettings((3,), 8)]
)
def test_vectorized_code_lengths_match_bit_by_bit_reference(settings):
    # Synthetic texts that end before, at and after a block boundary, plus edge cases.
    source_text = " ".join(generate_words(Random(0), 400))
    training_texts = [source_text[:300]] * 20 + [source_text[:600], "\0" * 40]
    texts = (
        [source_text[size : 2 * size] for size in (*range(120, 136), 255, 256, 700)]
        + EDGE_CASE_TEXTS[:8]
        + ["\0" * 200]
    )
    bit_contexts = (
        pair
        for text in training_texts
        for pair in extract_bit_contexts(text, settings.orders)
    )
    counts = Counter(
        (context, bit) for contexts, bit in bit_contexts for context in contexts
    )
    expected = [compute_reference_code_length(text, counts, settings) for text in texts]
    assert train_model(training_texts, settings).code_lengths(
        make_texts(texts)
    ) == pytest.approx(expected, rel=1e-4)


def test_looks_up_each_distinct_context_byte_pair_once():
    # Synthetic random letters, so many long contexts share the same short suffix.
    text = "".join(Random(0).choices("abcde", k=20_000))
    model = train_model([text])
    padded_text = f"^^^^{text}$"
    distinct_ngrams = {
        padded_text[offset - order : offset + 1]
        for order in SETTINGS.orders
        for offset in range(4, len(padded_text))
    }
    with patch.object(
        CountTable, "find", autospec=True, side_effect=CountTable.find
    ) as find_spy:
        model.code_lengths(make_texts([text]))
    assert sum(len(call.args[1]) for call in find_spy.call_args_list) == 2 * len(
        distinct_ngrams
    )


def test_computes_one_exponential_per_bit_and_amortizes_logarithms():
    text = "abcdefgh" * 1000
    model = train_model([text])
    with (
        patch.object(np, "exp", wraps=np.exp) as exp_spy,
        patch.object(np, "log", wraps=np.log) as log_spy,
        patch.object(np, "log1p", wraps=np.log1p) as log1p_spy,
    ):
        model.code_lengths(make_texts([text]))
    evaluation_count = sum(
        np.size(call.args[0])
        for spy in (exp_spy, log_spy, log1p_spy)
        for call in spy.call_args_list
    )
    assert 1 <= evaluation_count / (8 * len(text)) < 1.25


def test_incremental_adds_preserve_all_events_despite_hash_collisions():
    # Synthetic random letters.
    texts = [
        None,
        "\0" * 9,
        *[
            "".join(Random(seed % 20).choices("abcdefghijklmnop", k=1000))
            for seed in range(40)
        ],
    ]
    events = Events(SETTINGS)
    model = train_model(texts[:10])
    for text in texts:
        events.add(make_texts([text]))
    expected_events, _ = SETTINGS.events(make_texts(texts))
    assert (
        len(set(expected_events))
        < len(events.listed)
        < 1.05 * len(set(expected_events))
    )
    assert np.array_equal(events.listed[events.positions()], expected_events)
    assert np.array_equal(
        np.sort(events.listed.repeat(events.times())), np.sort(expected_events)
    )
    assert np.array_equal(
        model.code_lengths_of(events), model.code_lengths(make_texts(texts))
    )


def test_slices_are_bounded_by_byte_size_and_distinct_events():
    # Synthetic texts of about half a megabyte each: either a repeated pattern or random characters.
    repetitive_texts = ["abcd" * (1 << 17)] * 20
    random_texts = [
        np.random.default_rng(seed)
        .integers(32, 127, 400_000, np.uint8)
        .tobytes()
        .decode()
        for seed in range(5)
    ]
    batches = [
        pa.record_batch({"text": [text]}) for text in repetitive_texts + random_texts
    ]
    rebatched_texts = [
        batch["text"].to_pylist()
        for batch, _ in lm_scoring._with_events(batches, SETTINGS)
    ]
    assert rebatched_texts == [
        repetitive_texts[:16],
        repetitive_texts[16:] + random_texts[:2],
        random_texts[2:4],
        random_texts[4:],
    ]


def test_spark_counts_and_scores_match_local_model(spark):
    texts = ["The cat sat.", "The cat sat.", *EDGE_CASE_TEXTS]
    rows = list(zip([None, *range(1, len(texts))], texts))
    model = train_mixing_model(make_documents_df(spark, rows), SETTINGS)
    local_model = train_model(texts)
    (table,) = local_model.tables
    assert np.array_equal(model.common.keys, table.keys) and np.array_equal(
        model.common.counts, table.counts
    )
    bits_counted = 4 * model.common.counts.sum(dtype=float)
    assert bits_counted == 4 * 8 * (len(make_texts(texts).data) + len(texts))
    scores = {
        row.doc_id: row.score
        for row in score_with_mixing(make_documents_df(spark, rows), model).collect()
    }
    local_scores = {
        doc_id: -local_model.code_lengths(make_texts([text]))[0] * math.log10(2)
        for doc_id, text in rows
    }
    assert scores == pytest.approx(local_scores, rel=1e-4)


def test_unseen_contexts_are_unaffected_by_unrelated_counts(spark):
    # Synthetic random letters and digits, which share only the start-of-text context.
    letters = "".join(Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    digits_df = make_documents_df(
        spark, [(1, "".join(Random(0).choices("0123456789", k=2000)))]
    )
    small_model, large_model = (
        train_mixing_model(make_documents_df(spark, [(1, text)]))
        for text in (letters[:10], letters)
    )
    assert score_with_mixing(digits_df, large_model).first().score == pytest.approx(
        score_with_mixing(digits_df, small_model).first().score
    )


@pytest.mark.usefixtures("full_scale")
@pytest.mark.parametrize("limit", [0, 1000])
def test_joining_contexts_over_broadcast_limit_preserves_scores(spark, sample, limit):
    training_df = make_documents_df(spark, enumerate(sample[:30]))
    rows = add_duplicate_and_null_keys(list(enumerate(sample[:200] + EDGE_CASE_TEXTS)))
    with configured(spark, {MAX_BROADCAST_ROWS.key: MAX_BROADCAST_ROWS.default}):
        broadcast_model = train_mixing_model(training_df)
    with configured(spark, {MAX_BROADCAST_ROWS.key: limit}):
        split_model = train_mixing_model(training_df)
    assert (
        broadcast_model.rare is None
        and limit // 2 <= len(split_model.common.keys) <= limit
    )
    assert len(split_model.common.keys) + split_model.rare.count() == len(
        broadcast_model.common.keys
    )
    join_scores_df, broadcast_scores_df = (
        score_with_mixing(make_documents_df(spark, rows), model)
        for model in (split_model, broadcast_model)
    )
    assert_same_rows(join_scores_df, collect_sorted_rows(broadcast_scores_df))


def test_rare_context_join_does_not_shuffle_text_column(spark):
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, " ".join(generate_words(Random(doc_id), 50)))
            for doc_id in range(20)
        ],
    )
    tables_before = spark.catalog.listTables()
    with configured(
        spark, {MAX_BROADCAST_ROWS.key: 100, "spark.sql.adaptive.enabled": "false"}
    ):
        scores_df = score_with_mixing(documents_df, train_mixing_model(documents_df))
        with redirect_stdout(io.StringIO()) as plan:
            scores_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    assert sorted(row.doc_id for row in scores_df.collect()) == list(range(20))
    assert spark.catalog.listTables() == tables_before


def test_scans_stored_text_column_once(spark):
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, " ".join(generate_words(Random(doc_id), 50)))
            for doc_id in range(20)
        ],
    )
    with (
        configured(spark, {MAX_BROADCAST_ROWS.key: 100}),
        redirect_stdout(io.StringIO()) as plan,
    ):
        score_with_mixing(documents_df, train_mixing_model(documents_df)).explain(
            "formatted"
        )
    assert len(re.findall(r"ReadSchema: .*text:string", plan.getvalue())) == 1


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = train_mixing_model(make_documents_df(spark, []), SETTINGS)
    assert score_with_mixing(make_documents_df(spark, []), model).isEmpty()
    scored_rows = score_with_mixing(
        make_documents_df(spark, [(1, None), (2, "text" * 2000)]), model
    ).collect()
    assert [row.bits_per_byte for row in scored_rows] == pytest.approx([8, 8], rel=1e-4)


@pytest.mark.parametrize(
    "training", [["a A b\tc", "b a É", "b a É", None, "word x"], []]
)
def test_word_scores_match_formula_for_common_and_rare_words(spark, training):
    rows = list(enumerate(["A c\nunseen é É", *EDGE_CASE_TEXTS]))
    counts = Counter(token for text in training for token in (*words_of(text), ""))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in (*words_of(text), "")]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )
    word_counts = count_words(make_documents_df(spark, enumerate(training)))
    assert_same_rows(
        score_with_word_counts(
            make_documents_df(spark, add_duplicate_and_null_keys(rows)), word_counts, 3
        ),
        expected,
    )


def test_sample_corpus_baseline_scores_match_duckdb(spark, export):
    scores_df = queries.language_model_scores(spark, export).drop(
        "score", "bits_per_byte"
    )
    assert_same_rows(
        scores_df, fetch_duckdb_rows(export, queries_sql.WORD_COUNT_SCORES_SQL)
    )
