"""Test the corpus pipeline on a synthetic corpus seeded with a case for each stage."""

from __future__ import annotations

from pathlib import Path
from random import Random

import corpus_pipeline
from fleetlake.scratch import materialize
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_duplicate_and_null_keys,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows


def write_corpus(
    spark,
    data_dir: Path,
    document_rows: list[tuple],
    label_rows: list[tuple],
    benchmark_rows: list[tuple],
) -> str:
    make_documents_df(spark, document_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(spark, LABEL_SCHEMA, label_rows).write.parquet(f"{data_dir}/labels.parquet")
    frame(spark, BENCHMARK_SCHEMA, benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(
    spark, tmp_path, library_ids
):
    rng = Random(0)
    filler_words = generate_words(rng, 300)
    benchmark_text = " ".join(generate_words(rng, 20))
    texts = {
        doc_id: " ".join(rng.choices(filler_words, k=80)) for doc_id in range(100, 300)
    }
    toxic_ids = set(range(100, 300, 5))
    # A made-up word stands in for a toxic term.
    texts |= {doc_id: f"{texts[doc_id]} grumblewit" for doc_id in toxic_ids}
    texts |= {
        300: texts[101].replace("a", "A"),
        301: f"{texts[102]} more",
        103: f"{texts[103]} {benchmark_text}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS))
    label_rows = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(110, 280)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        add_duplicate_and_null_keys(list(reversed(texts.items()))),
        label_rows,
        [(1, benchmark_text)],
    )

    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_rows = collect_sorted_rows(make_documents_df(spark, texts.items()))
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, (toxic_ids, {0, 101}, {301}, {103}), strict=True
    ):
        filtered_df = materialize(stage(spark, documents_df, data_dir))
        remaining_rows = [row for row in remaining_rows if row[0] not in dropped_ids]
        assert filtered_df.dtypes == documents_df.dtypes
        assert_same_rows(documents_df := filtered_df, remaining_rows)
    expected = [
        (doc_id, len(library_ids(text)), library_ids(text), text)
        for doc_id, text, *_ in remaining_rows
    ]
    assert_same_rows(tokenize(spark, documents_df, data_dir), expected)


def test_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "text"]
        and result_df.isEmpty()
    )
