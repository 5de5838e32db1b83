"""Corpus pipeline stages. Each takes ``(spark, documents, data_dir)``, where ``data_dir`` contains auxiliary tables.

Filter stages return the retained documents with all columns unchanged. They first drop rows with a null ID and
deduplicate by ID, keeping the row with the lexicographically greatest text. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from fleetlake.llm import bpe
from fleetlake.llm.decontamination import find_leaks
from fleetlake.llm.exact_dedup import find_exact_duplicates
from fleetlake.llm.frames import deduplicate_by_id, anti_join_documents
from fleetlake.llm.near_dedup import near_duplicates
from fleetlake.llm.pieces import Vocabulary
from fleetlake.llm.queries import read_table
from fleetlake.llm.toxicity import classify_toxicity
from fleetlake.scratch import materialize


def _drop_documents(
    documents: DataFrame, find_rows_to_drop: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    documents = deduplicate_by_id(documents)
    return anti_join_documents(
        documents, materialize(find_rows_to_drop(documents).select("doc_id"))
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a toxicity classifier trained on ``labels``. Null text is treated as empty."""
    labels = read_table(spark, data_dir, "labels")
    return _drop_documents(
        documents, lambda df: classify_toxicity(df, labels).filter("rejected")
    )


def drop_exact_copies(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact duplicates, keeping the largest ID per group. Null and empty texts are all treated as equal."""
    return _drop_documents(
        documents, lambda df: find_exact_duplicates(df).filter("NOT kept")
    )


def drop_near_copies(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID per cluster. Documents with no words are always kept."""
    return _drop_documents(documents, lambda df: near_duplicates(df).filter("NOT kept"))


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from ``benchmark``. Documents with null or empty text are kept."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _drop_documents(documents, lambda df: find_leaks(df, benchmark))


def tokenize(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, token ``ids`` and the decoded ``text`` per row. Null text produces no tokens."""
    decoded = bpe.encode_and_decode(documents, Vocabulary.load(spark))
    return decoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "text"
    )
