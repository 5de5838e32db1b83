"""Test detection of verbatim and re-parameterised benchmark leaks. The questions are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from fleetlake.llm import queries
from fleetlake.llm.decontamination import find_leaks, flag_contamination
from fleetlake.llm.templates import TokenType, Tokens
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_duplicate_and_null_keys,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

QUESTION_TEMPLATE = "{0} walks {2} {4} to school and {1} walks {3} {4}. How many more {4} does {5} walk than {1} in the morning?"
ITEM = QUESTION_TEMPLATE.format("Tom", "Ann", 5, 3, "miles", "Tom")
SHORT_ITEM = "what colour is burnt umber?"


def test_assigns_token_types():
    slots = Tokens.of(pa.array(["The “Émile” ran 1,200.5 km, twelve Hours."])).slots
    assert [TokenType(slot).name for slot in slots] == [
        "NONE",
        "NAME",
        "NONE",
        "NUMBER",
        "UNIT",
        "NUMBER",
        "UNIT",
    ]


@pytest.mark.usefixtures("full_scale")
def test_reparameterised_question_matches_only_with_consistent_substitutions(spark):
    padding = " ".join(generate_words(Random(0), 50_000))
    texts = {
        100: f"{padding}\n{ITEM}",
        101: QUESTION_TEMPLATE.format(
            "Zoë", "Raj", "12.5", "seven", "kilometres", "Zoë"
        ),
        102: ITEM.upper().replace(" ", "\n"),
        103: " ".join(ITEM.split()[:13]),
        104: f"Say, {SHORT_ITEM} Nobody knows.",
        200: QUESTION_TEMPLATE.format("Zoë", "Raj", 9, 2, "yards", "Kim").replace(
            "than Raj", "than Lee"
        ),
        201: QUESTION_TEMPLATE.format("Raj", "Raj", 9, 2, "yards", "Raj").replace(
            "more yards", "more hours"
        ),
        202: " ".join(ITEM.split()[:12]),
        203: "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15",
        204: "yes or no",
    }
    benchmark_rows = [
        *enumerate([ITEM, SHORT_ITEM, "7 " * 15, "yes or no", None, ""], start=1),
        (1, ITEM),
        (None, SHORT_ITEM),
    ]
    documents_df = make_documents_df(
        spark,
        add_duplicate_and_null_keys([*texts.items(), *enumerate(EDGE_CASE_TEXTS)]),
    )
    assert_same_rows(
        find_leaks(documents_df, frame(spark, BENCHMARK_SCHEMA, benchmark_rows)),
        [
            (100, 1, 23, 23, False),
            (101, 1, 23, 23, True),
            (102, 1, 23, 23, False),
            (103, 1, 13, 23, False),
            (104, 2, 5, 5, False),
            (104, None, 5, 5, False),
        ],
    )


def test_handles_empty_tables(spark):
    assert flag_contamination(
        make_documents_df(spark, []), frame(spark, BENCHMARK_SCHEMA, [(1, ITEM)])
    ).isEmpty()
    result_df = flag_contamination(
        make_documents_df(spark, [(1, ITEM), (1, ITEM)]),
        frame(spark, BENCHMARK_SCHEMA, []),
    )
    assert_same_rows(result_df, [(1, False, 0, 0, False)])


def test_sample_corpus_contamination_is_consistent_with_ngram_overlap(spark, export):
    def extract_word_ngrams(text: str, size: int) -> set[tuple]:
        words = text.lower().replace(".", " ").replace(",", " ").split()
        return {
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        }

    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, export, "documents").select("doc_id", "text")
        )
    )
    benchmark_texts = [
        text
        for _, text in collect_sorted_rows(
            queries.read_table(spark, export, "benchmark")
        )
    ]

    def find_overlapping_doc_ids(size: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(extract_word_ngrams(item, size) for item in benchmark_texts)
        )
        return {
            doc_id
            for doc_id, text in texts.items()
            if extract_word_ngrams(text, size) & benchmark_ngrams
        }

    contaminated_ids = {
        row.doc_id
        for row in queries.decontamination(spark, export)
        .filter("contaminated")
        .collect()
    }
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= contaminated_ids
        <= find_overlapping_doc_ids(8)
    )
