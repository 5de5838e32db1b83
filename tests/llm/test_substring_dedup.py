"""Tests for content-defined chunking and substring deduplication, verified by direct substring search."""

from __future__ import annotations

import textwrap
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm.substring_dedup import (
    ChunkingSettings,
    find_chunk_boundaries,
    gear_hashes,
    remove_duplicate_passages,
)
from fleetlake.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    add_duplicate_and_null_keys,
)


def split_into_chunks(words: list[str]) -> list[tuple]:
    texts = Texts.of(pa.array([" ".join(words)]))
    boundaries = find_chunk_boundaries(
        texts, texts.words(), ChunkingSettings().chunk_words
    )
    return [tuple(words[start:stop]) for start, stop in zip(boundaries, boundaries[1:])]


def test_vectorized_gear_hash_matches_rolling_hash():
    data = np.random.default_rng(0).integers(256, size=200, dtype=np.uint8)
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(
            ((rolling_hashes[-1] << 1) + int(gear_hashes(np.array([byte]))[0])) & 0xFFFF
        )
    assert gear_hashes(data).tolist() == rolling_hashes[1:]


def test_chunk_size_is_bounded_and_insertion_only_changes_nearby_chunks():
    words = generate_words(Random(0), 3000)
    before = split_into_chunks(words)
    after = split_into_chunks([*words[:100], "inserted", *words[100:]])
    assert (
        sum(before, ()) == tuple(words)
        and max(map(len, before)) <= 12
        and len(set(map(len, before))) > 5
    )
    assert len(set(before) - set(after)) <= 5 < 300 < len(before)


@pytest.mark.usefixtures("full_scale")
def test_removes_only_duplicate_passages_of_at_least_fifty_words(spark):
    rng = Random(0)
    passages = [
        generate_words(rng, length) for length in (*[50] * 30, *range(51, 120, 3))
    ]
    passages.append(rng.choices("abcdefg", k=50))
    short_passage = generate_words(rng, 49)
    intra_doc_passage = generate_words(rng, 80)

    def pad_with_filler(*parts: list[str]) -> str:
        return " ".join(
            word
            for part in (*parts, [])
            for word in (*generate_words(rng, rng.randint(0, 30)), *part)
        )

    originals = [
        pad_with_filler(passages[0][5:45]),
        *map(pad_with_filler, passages),
        *map(pad_with_filler, [short_passage] * 20),
        pad_with_filler(intra_doc_passage, intra_doc_passage),
    ]
    duplicates = [
        *map(pad_with_filler, passages + passages[:1] * 50),
        originals[1],
        originals[-1],
    ]
    rows = list(enumerate(originals + duplicates))
    results = collect_by_doc_id(
        remove_duplicate_passages(
            make_documents_df(spark, add_duplicate_and_null_keys(rows))
        )
    )

    assert (
        len(results) == len(rows)
        and results[len(rows) - 1].text == results[len(rows) - 2].text == ""
    )
    assert {doc_id for doc_id, row in results.items() if row.removed_bytes} == set(
        range(len(originals), len(rows))
    )
    preceding_bytes = b""
    for doc_id, text in rows:
        body = remaining = text.encode()
        for start, end in reversed(results[doc_id].removed_spans):
            assert (
                len(body[start:end].split()) >= 50
                and body[start:end] in preceding_bytes
            )
            remaining = remaining[:start] + remaining[end:]
        assert (remaining.decode(), len(body) - len(remaining)) == results[doc_id][1:3]
        preceding_bytes += body + b"\n"


def test_chunk_boundaries_ignore_whitespace_and_adjacent_documents():
    rng = Random(0)
    words = generate_words(rng, 500)
    respaced_text = "".join(
        rng.choice([" ", "  ", "\n", "\r\n", "\t\v\f", " " * 20]) + word
        for word in words
    )
    texts = Texts.of(pa.array([" ".join(words), None, " \n", respaced_text, ""]))
    boundaries = find_chunk_boundaries(
        texts, texts.words(), ChunkingSettings().chunk_words
    )
    assert (
        boundaries[boundaries <= 500].tolist()
        == (boundaries[boundaries >= 500] - 500).tolist()
    )


def test_removes_duplicates_with_different_line_breaks(spark):
    rng = Random(0)
    passages = [
        generate_words(rng, length) for length in (50, 60, 100) for _ in range(40)
    ]
    copies = [
        textwrap.fill(
            " ".join(generate_words(rng, 20) + passage + generate_words(rng, 20)), 72
        )
        for passage in passages
    ]
    results = collect_by_doc_id(
        remove_duplicate_passages(
            make_documents_df(spark, enumerate([*map(" ".join, passages), *copies]))
        )
    )
    missed_count = sum(
        not results[doc_id].removed_bytes
        for doc_id in range(len(passages), len(results))
    )
    assert missed_count == 0 and not any(
        results[doc_id].removed_bytes for doc_id in range(len(passages))
    )
    for doc_id, (passage, copy) in enumerate(zip(passages, copies), len(passages)):
        ((start, end),) = results[doc_id].removed_spans
        removed_words = copy.encode()[start:end].decode().split()
        assert len(removed_words) >= 50 and " ".join(removed_words) in " ".join(passage)


def test_within_document_deduplication_handles_edge_case_texts(spark):
    documents_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    results = collect_by_doc_id(
        remove_duplicate_passages(documents_df, ChunkingSettings(within_documents=True))
    )
    *unchanged_texts, repetitive_text = (
        results[doc_id].text for doc_id in range(len(EDGE_CASE_TEXTS))
    )
    assert (
        unchanged_texts == [text or "" for text in EDGE_CASE_TEXTS[:-1]]
        and 20 <= len(repetitive_text.split()) <= 20 + 12
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_documents_df(spark, [])).isEmpty()
