"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from fleetlake.llm import queries
from fleetlake.llm.near_dedup import MinHashSettings, near_duplicates
from fleetlake.llm.shingles import ShingleSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_duplicate_and_null_keys,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows


def extract_shingles(text: str | None) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_expected_components(rows: list[tuple]) -> list[tuple]:
    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        intersection_size = len(shingles[left_id] & shingles[right_id])
        if intersection_size and 4 * intersection_size >= 3 * (
            len(shingles[left_id]) + len(shingles[right_id]) - intersection_size
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in components.items()
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a synthetic near-duplicate corpus.

    It contains variants near the similarity threshold (without their original), a chain of successive edits,
    unrelated texts that share a passage, and edge cases.
    """
    rng = Random(0)

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            rng.choice("xyz") if position in positions else word
            for position, word in enumerate(words)
        ]

    original = generate_words(rng, 80)
    shared_passage = generate_words(rng, 60)
    chain = [generate_words(rng, 80)]
    boundary_case = generate_words(rng, 44)
    for _ in range(30):
        chain.append(replace_random_words(chain[-1], 2))
    variants = [replace_random_words(original, rng.randint(1, 4)) for _ in range(150)]
    partial_overlaps = [
        shared_passage + generate_words(rng, rng.randint(8, 30)) for _ in range(80)
    ]
    texts = [
        " ".join(words)
        for words in (
            *variants,
            *chain,
            *partial_overlaps,
            boundary_case,
            boundary_case[:34],
            boundary_case[11:],
        )
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two\twords",
        "two  WORDS",
        "two words more",
        *[texts[0].upper()] * 40,
    ]
    return list(zip(rng.sample(range(-200, 2000), len(texts)), texts))


def test_components_match_pairwise_comparison(spark, corpus):
    assert_same_rows(
        near_duplicates(make_documents_df(spark, add_duplicate_and_null_keys(corpus))),
        compute_expected_components(corpus),
    )


@pytest.mark.usefixtures("full_scale")
def test_small_bucket_and_block_limits_preserve_components(spark, corpus):
    result_df = near_duplicates(
        make_documents_df(spark, corpus),
        MinHashSettings(crowd_size=3, block_shingles=1200),
    )
    assert_same_rows(result_df, compute_expected_components(corpus))


def test_half_key_match_rate_is_consistent_with_miss_probability():
    texts = [generate_words(Random(seed), 84) for seed in range(500)]
    full_shingles, prefix_shingles = (
        ShingleSets.of(pa.array([" ".join(words[:size]) for words in texts]), 5)
        for size in (84, 64)
    )
    match_counts = (
        full_shingles.half_keys(40, 3) == prefix_shingles.half_keys(40, 3)
    ).sum(axis=1)
    match_probability = 0.75**3
    assert match_counts.mean() == pytest.approx(40 * match_probability, rel=0.03)
    assert match_counts.var() == pytest.approx(
        40 * match_probability * (1 - match_probability), rel=0.2
    )
    assert MinHashSettings().miss_probability(0.75) < 4e-5


def test_sample_corpus_matches_pairwise_comparison(spark, export):
    rows = collect_sorted_rows(
        queries.read_table(spark, export, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.near_dedup(spark, export), compute_expected_components(rows)
    )
