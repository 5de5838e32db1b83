"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import defaultdict

import pytest

from fleetlake.llm import queries, queries_sql
from fleetlake.llm.exact_dedup import (
    FingerprintSettings,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    fetch_duckdb_rows,
    lower_ascii,
    add_duplicate_and_null_keys,
)
from tests.support import assert_same_rows


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


def test_ignores_only_ascii_case(spark):
    long_prefix = "Tail differs " * 20_000
    texts = [
        "Same",
        "sAME",
        "same ",
        "É",
        "é",
        long_prefix + "a",
        long_prefix.upper() + "A",
        long_prefix + "b",
        *EDGE_CASE_TEXTS,
        *["hot"] * 300,
    ]
    rows = list(enumerate(texts, start=-3))
    assert_same_rows(
        find_exact_duplicates(
            make_documents_df(spark, add_duplicate_and_null_keys(rows))
        ),
        compute_expected_groups(rows),
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    settings = FingerprintSettings(chunk_bytes)
    rows = list(enumerate([None, "seven b", "Größe ÿ " * 40]))
    expected = []
    for doc_id, text in rows:
        text_bytes = lower_ascii(text).encode()
        hash_value = sum(
            byte * settings.base**position for position, byte in enumerate(text_bytes)
        )
        expected.append((doc_id, len(text_bytes), hash_value % settings.modulus))
    assert_same_rows(
        compute_fingerprints(make_documents_df(spark, rows), settings), expected
    )


@pytest.mark.usefixtures("full_scale")
def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    anagrams = ["xxé-abc", "XXé-ABC", "xxé-acb", "xxé-cab", "xxé-Cab", "éxx-abc"]
    rows = list(enumerate(anagrams + anagrams[:2] * 30))
    assert_same_rows(
        find_exact_duplicates(
            make_documents_df(spark, rows), FingerprintSettings(chunk_bytes=3, base=1)
        ),
        compute_expected_groups(rows),
    )


def test_handles_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_duckdb(spark, export):
    assert_same_rows(
        queries.exact_dedup(spark, export),
        fetch_duckdb_rows(export, queries_sql.EXACT_DEDUP_SQL),
    )
