"""Small synthetic corpora and helpers for the corpus operator tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetlake.llm.frames import MAX_HOT_GROUPS
from tests.support import NO_BROADCAST_CONF, frame

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string"}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}

# Force a small corpus to use the same query plans as a large one.
FULL_SCALE_CONF = {
    **NO_BROADCAST_CONF,
    MAX_HOT_GROUPS.key: 200,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "12 34",
    "ÄÖÜ straße İ",
    "日本語　の文 😀",
    "a" * 70_000,
    "word " * 30_000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "score kept count members row ids key pivot size text_sha256 component_id toxic _salt a.b".split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang]) rows, adding columns with conflicting names."""
    extra_columns = (lit("extra").alias(name) for name in _CONFLICTING_COLUMNS)
    return frame(spark, DOCUMENT_SCHEMA, rows).select("*", *extra_columns)


def add_duplicate_and_null_keys(rows: list[tuple]) -> list[tuple]:
    """Add rows that yield no new document: an exact duplicate, a null ID, and an existing ID with null text."""
    return [*rows, rows[0], (None, *rows[0][1:]), (rows[0][0], None)]


def generate_words(rng: Random, num_words: int) -> list[str]:
    """Generate random words, varied enough that no two texts share a phrase by chance."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def fetch_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection.sql(sql).fetchall()
