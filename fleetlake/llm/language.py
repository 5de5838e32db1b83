"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetlake.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, reduce_rows
from fleetlake.llm.frames import select_id_and_text, sanitize_text
from fleetlake.llm.tasks import Columns, map_partitions, map_slices
from fleetlake.scratch import staged

UNDETERMINED = "und"

# The model is broadcast, so cap its size in four-byte cells. This allows 256 languages at the default bucket count.
MAX_MODEL_CELLS = 1 << 26
# A task flushes its partial counts once it has buffered more than this many languages.
_LANGUAGES_IN_MEMORY = 32
_WORD_SEPARATOR = ord(" ")


@cache
def _is_letter() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _extract_letters(text_column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's lowercase letters as a ragged array of code points.

    Texts are padded at both ends, and each run of non-letters is collapsed to a single space.
    """
    texts = [f" {text} " for text in pc.utf8_lower(text_column).to_pylist()]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    letter_mask = _is_letter()[code_points]
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[offsets[:-1]] = True
    return np.where(letter_mask, code_points, _WORD_SEPARATOR)[
        keep_mask
    ], sizes_to_offsets(reduce_rows(np.add, keep_mask, offsets, np.int64))


@dataclass(frozen=True)
class NGrams:
    """Character n-grams of one to ``longest`` characters, hashed into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def sparse_rows(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the column indices of a CSR text-by-bucket matrix with row pointers ``offsets``.

        N-grams that would extend past the end of their text map to an extra bucket with zero weight.
        """
        hashes = np.zeros(len(code_points), np.uint64)
        is_complete = np.ones(len(code_points), bool)
        for shift in range(min(self.longest, len(code_points))):
            hashes[: len(code_points) - shift] += code_points[shift:]
            hashes *= GOLDEN_GAMMA
            yield np.where(
                is_complete, (hashes >> (64 - self.bits)).view(np.int64), self.buckets
            )
            is_complete[np.maximum(offsets[1:] - shift - 1, offsets[:-1])] = False


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: per-language log priors and a language-by-bucket matrix of log probabilities."""

    ngrams: NGrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, text_column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(text_column), UNDETERMINED), np.zeros(len(text_column))
        code_points, offsets = _extract_letters(text_column)
        scores = np.repeat(self.log_priors[:, None], len(text_column), axis=1)
        for buckets in self.ngrams.sparse_rows(code_points, offsets):
            for language_scores, weights in zip(scores, self.log_probabilities):
                language_scores += reduce_rows(
                    np.add, weights.take(buckets), offsets, np.float64
                )
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letter = np.diff(offsets) > 1
        predictions = np.array(self.languages, object)[scores.argmax(axis=0)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def _count_ngrams(examples: DataFrame, ngrams: NGrams) -> DataFrame:
    """Return the n-gram count ``n`` per ``lang`` and ``bucket``. The extra bucket holds the document count."""

    def flush_counts(counts: dict[str, np.ndarray]) -> Iterator[Columns]:
        while counts:
            language, bucket_counts = counts.popitem()
            nonzero_buckets = np.flatnonzero(bucket_counts)
            yield {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "n": bucket_counts[nonzero_buckets],
            }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                if language not in counts:
                    counts[language] = np.zeros(ngrams.buckets + 1, np.int64)
                bucket_counts = counts[language]
                num_documents = bucket_counts[-1] + len(texts)
                for buckets in ngrams.sparse_rows(*_extract_letters(texts)):
                    np.add.at(bucket_counts, buckets, 1)
                bucket_counts[-1] = num_documents
                if len(counts) > _LANGUAGES_IN_MEMORY:
                    yield from flush_counts(counts)
        yield from flush_counts(counts)

    partial_counts_df = map_partitions(
        examples, count_partition, "lang string, bucket int, n long"
    )
    return partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train_language_model(
    documents: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on all rows with non-null ``text`` and ``lang``. Rows are not deduplicated.

    Only the aggregated counts are collected to the driver. If there are no valid rows, the model has no languages.
    """
    examples_df = (
        documents.select("text", "lang")
        .dropna()
        .select(sanitize_text(), col("lang").cast("string"))
    )
    max_languages = MAX_MODEL_CELLS // ngrams.buckets
    with staged(_count_ngrams(examples_df, ngrams)) as counts_df:
        language_rows = counts_df.filter(col("bucket") == ngrams.buckets).take(
            max_languages + 1
        )
        if len(language_rows) > max_languages:
            raise ValueError(
                f"more than {max_languages} languages do not fit a model of {ngrams.bits} bits"
            )
        counts_table = counts_df.toArrow()
    languages = tuple(sorted(row.lang for row in language_rows))
    counts = np.zeros((len(languages), ngrams.buckets + 1))
    language_indices = pc.index_in(
        counts_table["lang"], pa.array(languages, counts_table["lang"].type)
    )
    counts[language_indices.to_numpy(), counts_table["bucket"].to_numpy()] = (
        counts_table["n"].to_numpy()
    )
    smoothed = counts[:, :-1] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, :-1] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        ngrams,
        languages,
        np.log(counts[:, -1] / counts[:, -1].sum()),
        log_probabilities,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full text, returning ``doc_id``, ``lang_pred`` and ``score`` (posterior probability).

    Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages. Ties
    go to the first language in lexicographic order. Null and duplicate ids are preserved. No shuffle is required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        languages, scores = broadcast_model.value.predict(batch["text"])
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    return map_slices(
        select_id_and_text(documents),
        predict_batch,
        "doc_id long, lang_pred string, score double",
    )
