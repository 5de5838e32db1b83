"""Tests for BPE and the token store, using round trips and the tokenizers library as a reference."""

from __future__ import annotations

import hashlib
import json
import zlib
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from fleetlake import filesystem
from fleetlake.llm import bpe, pieces, queries
from fleetlake.llm.pieces import Vocabulary
from fleetlake.llm.token_store import LibraryEncoder, OrcLayout, TokenStore
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_duplicate_and_null_keys,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

ENCODERS = [bpe.SpeculativeEncoder, LibraryEncoder]
EDGE_CASE_FRAGMENTS = [
    *"   \n\n\t\r\v\f\x1c\x85\xa0 　​\x00'.,!<|1²éß×́я日😀Ss",
    "the",
    "aaaa",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("encoder", ENCODERS)
def test_token_ids_match_library_when_piece_cache_overflows(
    vocabulary, library_ids, monkeypatch, encoder
):
    monkeypatch.setattr(pieces, "_TABLE_BITS", 8)
    monkeypatch.setattr(pieces, "_REMEMBERED_IDS", 60_000)
    rng = Random(0)
    encode = encoder(vocabulary).encode
    for _ in range(6):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(1500)
        ]
        texts += [
            " ".join(generate_words(rng, 300)),
            *(f" {'x' * size}{suffix}" for size in range(18, 26) for suffix in "ab"),
        ]
        assert encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


@pytest.mark.parametrize("encoder", ENCODERS)
def test_character_classes_match_library(vocabulary, library_ids, encoder):
    code_points = [
        *range(0x600),
        *range(0x600, 0xD800, 37),
        *range(0xE000, 0x32000, 101),
    ]
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)}1  {chr(code_point)}."
        for code_point in code_points
    ]
    assert encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_verification_rejects_exactly_the_incorrect_greedy_matches(vocabulary):
    encoder = bpe.SpeculativeEncoder(vocabulary)
    words = [f" {word}".encode() for word in generate_words(Random(0), 3000)] + list(
        map(bytes, product(b"a0=.", repeat=5))
    )
    tokens, offsets, failed_indices = encoder.speculate(words)
    proposals = np.split(tokens, offsets[1:-1])
    mismatched_indices = [
        index
        for index, word in enumerate(words)
        if proposals[index].tolist() != encoder.merges.apply(word)
    ]
    assert failed_indices.tolist() == mismatched_indices and 0 < len(
        mismatched_indices
    ) < len(words)


def test_edge_case_rows_round_trip(spark, vocabulary, library_ids):
    rows = add_duplicate_and_null_keys(
        [(-1, "An end<|endoftext|> and more"), *enumerate(EDGE_CASE_TEXTS)]
    )
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert_same_rows(
        decoded_df, [(doc_id, library_ids(text), text or "") for doc_id, text in rows]
    )
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()
    assert_same_rows(
        bpe.encode(make_documents_df(spark, [(1, None)]), vocabulary), [(1, [])]
    )


def test_decoding_arbitrary_ids_matches_library(spark, vocabulary):
    rng = Random(0)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    rows = [
        (doc_id, rng.choices([*range(90, 260), 50256, 60000], k=6))
        for doc_id in range(300)
    ]
    expected = [
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in rows
    ]
    encoded_df = frame(
        spark,
        {"doc_id": "bigint", "ids": "array<int>"},
        [*rows, (-1, None), (-2, [64, None, -5])],
    )
    assert_same_rows(
        bpe.decode(encoded_df, vocabulary).drop("ids"), [*expected, (-1, ""), (-2, "a")]
    )


def test_rejects_unsupported_tokenizer(vocabulary):
    with pytest.raises(ValueError, match="a normalizer"):
        Vocabulary.parse(
            json.dumps(
                json.loads(vocabulary.definition) | {"normalizer": {"type": "NFC"}}
            )
        )


def test_token_store_preserves_stream_order(spark, tmp_path, vocabulary, library_ids):
    rows = [(50, "last of all"), *enumerate(EDGE_CASE_TEXTS, start=-4)]
    store = TokenStore(spark, str(tmp_path / "odd"))
    store.write(
        make_documents_df(spark, add_duplicate_and_null_keys(rows)),
        vocabulary,
        end_id=2,
    )
    ids_by_doc = {doc_id: [*library_ids(text), 2] for doc_id, text in sorted(rows)}
    assert_same_rows(
        store.read(),
        [
            (doc_id, len(token_ids), token_ids)
            for doc_id, token_ids in ids_by_doc.items()
        ],
    )
    token_counts = list(map(len, ids_by_doc.values()))
    assert_same_rows(
        store.positions(),
        zip(ids_by_doc, accumulate(token_counts, initial=0), token_counts),
    )

    empty_store = TokenStore(spark, str(tmp_path / "empty"))
    empty_store.write(make_documents_df(spark, []), vocabulary, end_id=2)
    assert empty_store.read().isEmpty() and empty_store.positions().isEmpty()


def test_orc_stripes_indexes_and_bloom_filters_prune_lookups(
    spark, tmp_path, vocabulary
):
    store = TokenStore(spark, str(tmp_path))
    documents_df = spark.range(40_000).selectExpr(
        "2 * id AS doc_id", "sha2(string(id), 256) AS text"
    )
    store.write(
        documents_df,
        vocabulary,
        2,
        OrcLayout(stripe_bytes=1 << 16, bloom_false_positives=1e-4),
    )
    files = sorted(tmp_path.glob("shards/*.orc"))
    assert len(files) > 1 and all(orc.ORCFile(file).nstripes > 1 for file in files)
    stored = pa.concat_tables(
        orc.read_table(file, ["doc_id", "n_tokens"]) for file in files
    ).to_pydict()
    assert stored["doc_id"] == list(range(0, 80_000, 2))
    offsets = accumulate(stored["n_tokens"], initial=0)
    assert_same_rows(
        store.positions(), zip(stored["doc_id"], offsets, stored["n_tokens"])
    )

    orc_file_class = getattr(spark._jvm, "org.apache.orc.OrcFile")
    options = orc_file_class.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file_class.createReader(
        filesystem.resolve_path(spark, str(files[0]))[1], options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0)).toString()
    assert (
        "ROW_INDEX" in footer
        and "BLOOM_FILTER" in footer
        and footer.count("DIRECT_V2") == 5
    )

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        matched_df = store.lookup([doc_id])
        count = len(matched_df.collect())
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return count, scan.metrics().apply("numOutputRows").value()

    matched_count, scanned_count = count_matched_and_scanned_rows(3000)
    assert matched_count == 1 and scanned_count <= 1000
    assert count_matched_and_scanned_rows(3001) == (0, 0)
    assert (
        len(store.lookup([3000, 3002]).inputFiles()) == 1
        and store.lookup([-1]).isEmpty()
    )


def test_sample_corpus_checksums(spark, data_root, library_ids):
    data_dir = f"{data_root}/sf0.001"
    documents = sorted(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    id_arrays = [np.array([*library_ids(text), 2], "<u4") for _, text in documents]
    expected = zip(
        dict(documents),
        accumulate(map(len, id_arrays), initial=0),
        map(len, id_arrays),
        map(zlib.crc32, id_arrays),
    )
    assert_same_rows(queries.token_files(spark, data_dir), expected)

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(token_ids) - 1,
            sha256_hex(",".join(map(str, token_ids[:-1]))),
            sha256_hex(text),
        )
        for (doc_id, text), token_ids in zip(documents, id_arrays)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)


@pytest.mark.parametrize("share", [1, 2, 7])
def test_token_ids_are_independent_of_piece_batch_size(
    vocabulary, library_ids, monkeypatch, share
):
    monkeypatch.setattr(pieces, "_PIECES_AT_ONCE", share)
    texts = [
        "It's one,  two\n\nthree: 45 straße " * 5,
        None,
        "",
        "日本語　の文 😀",
        "last",
        "",
    ]
    assert bpe.SpeculativeEncoder(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == list(map(library_ids, texts))
