"""Test byte views, batch slicing, skewed joins and connected components against plain Python."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from fleetlake.llm.components import connected_components
from fleetlake.llm.frames import (
    select_id_and_text,
    get_rows_with_duplicate_keys,
    deduplicate_by_id,
)
from fleetlake.llm.tasks import slices
from fleetlake.llm.texts import Texts
from fleetlake.llm.word_index import WordIndex
from fleetlake.session import configured
from tests.llm.support import make_documents_df, words_of
from tests.support import assert_same_rows, frame


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbÉ \t\n\x0b\x00\xa0", max_size=40), min_size=2))
def test_word_spans_and_hashes_match_regex_tokenization(rows):
    texts = Texts.of(pa.array(rows, pa.string()).slice(1)).lower_ascii()
    spans = texts.words()
    words = [word.decode() for word in texts.extract(spans).to_pylist()]
    assert [
        words[start:stop] for start, stop in zip(spans.bounds, spans.bounds[1:])
    ] == list(map(words_of, rows[1:]))
    hashes = texts.hashes(spans)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize("listed", [0, 1, 3, 700])
def test_word_index_distinguishes_words_by_single_byte_or_length(listed):
    # Synthetic words with lengths on both sides of each packing threshold.
    words = sorted(
        {
            bytes([0] * prefix_len + [byte] + [0] * suffix_len)
            for prefix_len in range(20)
            for suffix_len in range(20)
            for byte in b"\0aq"
        }
    )
    word_to_index = {
        word: index
        for index, word in enumerate(Random(0).sample([b"", *words], listed))
    }
    texts = Texts.of(pa.array([b" ".join(words[:500]), None, b"\n".join(words[500:])]))
    indices, unmatched_words = WordIndex(
        pa.array(list(word_to_index), pa.binary())
    ).find(texts, texts.words())
    assert indices.tolist() == [word_to_index.get(word, -1) for word in words]
    assert unmatched_words.to_pylist() == [
        word for word in words if word not in word_to_index
    ]


def test_slices_limit_size_without_splitting_rows():
    batch = pa.record_batch(
        {"text": ["a" * 30, None, "b" * 500, "c" * 40, "d" * 40, "e"]}
    )
    assert list(map(len, slices([batch], max_bytes=100))) == [2, 1, 2, 1]


def test_deduplicate_by_id_keeps_full_row_with_max_text(spark):
    documents_df = make_documents_df(
        spark,
        [
            (1, "a", "x"),
            (1, "b", "y"),
            (1, "b", "z"),
            (2, None),
            (2, None),
            (None, "c"),
        ],
    )
    deduplicated_df = deduplicate_by_id(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang"),
        [(1, "b", "z"), (2, None, None)],
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The text is corrupted on purpose for this test.
    corrupted_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert_same_rows(select_id_and_text(corrupted_df), [(1, "a�b")])


@pytest.mark.usefixtures("full_scale")
def test_shuffle_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id < 2000, -1, id div 2) AS key"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = get_rows_with_duplicate_keys(
            skewed_df, ["key"], F.min("doc_id").alias("first")
        )
        assert_same_rows(
            joined_df.select("doc_id", "first"),
            [(n, 0 if n < 2000 else n - n % 2) for n in range(3000)],
        )
        assert (
            max(
                row[1]
                for row in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 1000
        )


def test_connected_components_are_exact_when_edges_span_multiple_tasks(spark):
    ids = Random(0).sample(range(-500, 500), 400)
    path, star = ids[:200], ids[200:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        (path[1], path[0]),
        (None, 7),
        (900, 900),
    ]
    Random(1).shuffle(edges)
    components_df = connected_components(
        frame(spark, {"a": "bigint", "b": "bigint"}, edges), edges_per_task=120
    )
    assert_same_rows(
        components_df,
        [
            (node, min(group))
            for group in (path, star)
            for node in group
            if node != min(group)
        ],
    )
