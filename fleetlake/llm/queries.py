"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables. Queries that train a
model hold out one fold of the documents and flag it as ``held_out`` for evaluation.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from fleetlake.llm import bpe
from fleetlake.llm.arrays import from_list_array
from fleetlake.llm.decontamination import flag_contamination
from fleetlake.llm.exact_dedup import find_exact_duplicates
from fleetlake.llm.frames import deduplicate_by_id
from fleetlake.llm.html_text import extract_main_text
from fleetlake.llm.language import identify_languages, train_language_model
from fleetlake.llm.lm_scoring import (
    count_words,
    score_with_mixing,
    score_with_word_counts,
    train_mixing_model,
)
from fleetlake.llm.near_dedup import near_duplicates
from fleetlake.llm.pieces import Vocabulary
from fleetlake.llm.substring_dedup import remove_duplicate_passages
from fleetlake.llm.tasks import Columns, map_slices
from fleetlake.llm.texts import Texts
from fleetlake.llm.token_store import TokenStore
from fleetlake.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from fleetlake.operators.frames import repartition_if_small
from fleetlake.scratch import new_folder

END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 80% of the labels.

    ``predicted`` uses a global threshold, while ``rejected`` uses the threshold for the document's language.
    """
    held_out = _in_fold(0, 5)
    classified = classify_toxicity(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~held_out),
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return classified.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def _compute_id_checksums(part: pa.RecordBatch) -> Columns:
    ids, offsets = from_list_array(part["ids"])
    return {
        "doc_id": part["doc_id"],
        "ids_crc32": list(map(zlib.crc32, np.split(ids.astype("<u4"), offsets[1:-1]))),
    }


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to ORC as token IDs, then read it back for each document's stream position and checksum."""
    store = TokenStore(spark, new_folder(spark))
    store.write(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(spark),
        END_OF_DOCUMENT,
    )
    checksums = map_slices(
        store.read().select("doc_id", "ids"),
        _compute_id_checksums,
        "doc_id long, ids_crc32 long",
    )
    return store.positions().join(checksums, "doc_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under context-mixing and unigram models, both trained on 80% of the corpus."""
    documents = deduplicate_by_id(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    held_out = _in_fold(1, 5)
    train_docs = documents.filter(~held_out)
    mixing_scores = score_with_mixing(documents, train_mixing_model(train_docs))
    scores = score_with_word_counts(documents, count_words(train_docs)).join(
        mixing_scores, "doc_id"
    )
    return scores.select("doc_id", held_out, *scores.columns[1:])


def _compute_text_digests(part: pa.RecordBatch) -> Columns:
    texts = Texts.of(part["text"]).lower_ascii()
    digests = [hashlib.sha256(texts[row]).hexdigest() for row in range(len(texts))]
    return {"doc_id": part["doc_id"], "text_sha256": digests}


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest of its normalized text for external matching."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    digests = map_slices(
        deduplicate_by_id(documents),
        _compute_text_digests,
        "doc_id long, text_sha256 string",
    )
    return find_exact_duplicates(documents).join(digests, "doc_id")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return flag_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), Vocabulary.load(spark)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages from each document that already occur earlier in the corpus."""
    return remove_duplicate_passages(_read_documents(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicates(_read_documents(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(repartition_if_small(read_table(spark, data_dir, "pages")))
