"""Scores texts by their likelihood under a context-mixing model or a unigram baseline trained on a corpus.

Both models lowercase ASCII letters and treat null text as empty. Neither deduplicates its training rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    when,
    xxhash64,
)

from fleetlake.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    reduce_rows,
    to_list_array,
)
from fleetlake.llm.context_mixing import (
    CountTable,
    Events,
    MixingModel,
    MixingSettings,
    count_contexts,
)
from fleetlake.llm.frames import select_id_and_text, deduplicate_by_id, sanitize_text
from fleetlake.llm.tasks import Columns, map_partitions, map_slices, slices
from fleetlake.llm.texts import Texts
from fleetlake.llm.word_index import WordIndex
from fleetlake.scratch import materialize, materialize_bucketed
from fleetlake.session import MAX_BROADCAST_ROWS, SHUFFLE_PARTITIONS

# Limits on the number and byte length of the frequent words whose counts are broadcast. Other words use a join.
MAX_COMMON_WORDS = 200_000
_COMMON_WORD_BYTES = 64
_WORD_SLICE_BYTES = 4 << 20
# Texts share most of their events, so larger slices save lookups. Small batches are buffered into a slice until it
# reaches or exceeds either the byte threshold or the listed-event threshold.
_SLICE_BYTES, _SLICE_EVENTS = 8 << 20, 1 << 19
_SLICED_TEXTS_SCHEMA = "slice long, doc_id long, text string, missing array<long>"
_SCORES_SCHEMA = "doc_id long, score double, bits_per_byte double"


@dataclass(frozen=True)
class TrainedModel:
    """Context counts for a corpus, split into an in-memory ``common`` table and an optional ``rare`` DataFrame."""

    settings: MixingSettings
    common: CountTable
    rare: DataFrame | None


def _with_events(
    batches: Iterable[pa.RecordBatch], settings: MixingSettings
) -> Iterator[tuple[pa.RecordBatch, Events]]:
    """Combine batches into larger slices and yield each with its events. More varied texts produce smaller slices."""
    buffer = []
    buffered_bytes = 0
    events = Events(settings)
    for batch in batches:
        buffer.append(batch)
        events.add(Texts.of(batch["text"]).lower_ascii())
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _SLICE_BYTES or len(
            events.listed
        ) >= _SLICE_EVENTS:
            yield pa.concat_batches(buffer), events
            buffer = []
            buffered_bytes = 0
            events = Events(settings)
    if buffer:
        yield pa.concat_batches(buffer), events


def _build_count_table(context_counts: pa.Table) -> CountTable:
    keys, row_indices = np.unique(
        context_counts["key"].to_numpy().view(np.uint64), return_index=True
    )
    return CountTable(
        keys,
        from_list_array(context_counts["counts"].combine_chunks())[0].reshape(-1, 16)[
            row_indices
        ],
    )


def train_mixing_model(
    documents: DataFrame, settings: MixingSettings = MixingSettings()
) -> TrainedModel:
    """Train a context-mixing model by counting every bit of ``text`` in each of its contexts.

    Counts are stored in a partitioned table with one row per distinct context. Only the most frequent contexts are
    collected to the driver: at most ``spark.fleetlake.maxBroadcastRows`` rows of 72 bytes each. With no training
    text, the model assigns equal probability to all bytes.
    """

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, events in _with_events(batches, settings):
            yield {"event": events.listed.view(np.int64), "times": events.times()}

    def count_batch_contexts(batch: pa.RecordBatch) -> Columns:
        table = count_contexts(
            batch["event"].to_numpy().view(np.uint64),
            batch["times"].to_numpy(),
            settings,
        )
        row_indices, nibbles = table.counts.nonzero()
        return {
            "key": table.keys[row_indices].view(np.int64),
            "half": nibbles,
            "times": table.counts[row_indices, nibbles],
        }

    events_df = map_partitions(
        documents.select(sanitize_text()), count_events, "event long, times long"
    )
    events_df = events_df.groupBy("event").agg(F.sum("times").alias("times"))
    nibble_sums = (
        F.sum(when(col("half") == nibble, col("times")).otherwise(0))
        for nibble in range(16)
    )
    counts = array(*nibble_sums).cast("array<float>").alias("counts")
    # Bin contexts into a few hundred log-frequency levels to find the most frequent without a global sort.
    level = floor(8 * log2(F.sum("times"))).alias("level")
    partial_counts_df = map_slices(
        events_df, count_batch_contexts, "key long, half int, times long"
    )
    contexts_df = materialize(partial_counts_df.groupBy("key").agg(counts, level))

    row_budget = MAX_BROADCAST_ROWS.of(documents.sparkSession)
    is_rare = lit(False)
    rare_df = None
    for frequency_level, num_rows in sorted(
        contexts_df.groupBy("level").count().collect(), reverse=True
    ):
        if (row_budget := row_budget - num_rows) < 0:
            is_rare = col("level") <= frequency_level
            rare_df = contexts_df.filter(is_rare).drop("level")
            break
    return TrainedModel(
        settings,
        _build_count_table(contexts_df.filter(~is_rare).drop("level").toArrow()),
        rare_df,
    )


def _find_missing_keys(
    events: np.ndarray, common_counts: CountTable, settings: MixingSettings
) -> np.ndarray:
    """Return the distinct context keys of ``events`` that are missing from ``common_counts``."""
    # A suffix is at least as frequent as the full context, so skip events whose longest context is common.
    row_indices = common_counts.find(settings.keys(events, settings.orders[-1]))
    events = events[np.minimum(row_indices[::2], row_indices[1::2]) < 0]
    keys = np.concatenate([settings.keys(events, order) for order in settings.orders])
    return np.unique(keys[common_counts.find(keys) < 0]).view(np.int64)


def score_with_mixing(documents: DataFrame, model: TrainedModel) -> DataFrame:
    """Score each row's full text, returning ``doc_id``, ``score`` (log10 probability) and ``bits_per_byte``.

    Common contexts are broadcast and rare contexts are joined to the slices that need them, so scores do not depend
    on how the counts are split. The end-of-text marker is scored as one byte, so empty texts also get a score. Null
    and duplicate ids are preserved.
    """
    settings = model.settings
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(model.common)

    def score_batches(
        batches: Iterator[pa.RecordBatch], *rare_tables: CountTable
    ) -> Iterator[Columns]:
        for batch, events in _with_events(batches, settings):
            bits = MixingModel(
                settings, (broadcast_counts.value, *rare_tables)
            ).code_lengths_of(events)
            yield {
                "doc_id": batch["doc_id"],
                "score": -bits * np.log10(2),
                "bits_per_byte": bits / events.sizes(),
            }

    if model.rare is None:
        return map_partitions(
            select_id_and_text(documents), score_batches, _SCORES_SCHEMA
        )

    def assign_slice_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for slice_id, (batch, events) in enumerate(
            _with_events(batches, settings), TaskContext.get().partitionId() << 32
        ):
            keys = _find_missing_keys(events.listed, broadcast_counts.value, settings)
            slice_ids = np.full(len(batch), slice_id)
            # Distribute the slice's missing context keys evenly across its rows.
            missing_keys = to_list_array(
                keys, np.arange(len(batch) + 1) * len(keys) // len(batch)
            )
            yield {
                "slice": slice_ids,
                "doc_id": batch["doc_id"],
                "text": batch["text"],
                "missing": missing_keys,
            }

    def score_with_rare_counts(rows: pa.Table, rare_counts: pa.Table) -> pa.Table:
        return pa.concat_tables(
            map(
                pa.table,
                score_batches(
                    slices(rows.to_batches()), _build_count_table(rare_counts)
                ),
            )
        )

    # Materialize so both cogroup inputs see the same slice assignments, and bucket so only the counts are shuffled.
    texts_df = select_id_and_text(documents)
    num_buckets = max(
        SHUFFLE_PARTITIONS.of(texts_df.sparkSession),
        2 * texts_df.rdd.getNumPartitions(),
    )
    sliced_df = materialize_bucketed(
        map_partitions(texts_df, assign_slice_ids, _SLICED_TEXTS_SCHEMA),
        "slice",
        num_buckets,
    )
    lookup_keys_df = sliced_df.select(
        col("slice").alias("wanted_by"), explode("missing").alias("key")
    )
    rare_counts_by_slice = lookup_keys_df.join(model.rare.hint("merge"), "key").groupBy(
        "wanted_by"
    )
    # Both cogroup inputs share lineage, so alias the columns to avoid ambiguous column references.
    aliased_df = sliced_df.select(
        *(col(name).alias(name) for name in ("slice", "doc_id", "text"))
    )
    return (
        aliased_df.groupBy("slice")
        .cogroup(rare_counts_by_slice)
        .applyInArrow(score_with_rare_counts, _SCORES_SCHEMA)
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Return each distinct ``word`` (as bytes) and its ``count``. The empty word is the end-of-text token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = Texts.of(batch["text"]).lower_ascii()
            word_counts = pc.value_counts(texts.extract(texts.words()))
            yield {
                "word": word_counts.field("values"),
                "count": word_counts.field("counts"),
            }
            yield {"word": [b""], "count": [len(batch)]}

    partial_counts_df = map_partitions(
        documents.select(sanitize_text()),
        count_partition,
        "word binary, count long",
        _WORD_SLICE_BYTES,
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def score_with_word_counts(
    documents: DataFrame, counts: DataFrame, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score documents with a smoothed unigram model built from the output of :func:`count_words`.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``. A text's tokens are its words
    plus an end-of-text token. Each contributes ``log10((c + 0.5) / (N + 0.5 * (V + 1)))``, where c is its training
    count, N the total token count and V the vocabulary size. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the lexicographically greatest text.
    """
    counts = materialize(counts)
    word, count = col("word"), col("count")
    totals = counts.agg(
        F.sum(count), F.count("*"), F.sum(when(length(word) == 0, count))
    ).first()
    total_tokens, vocab_size, end_token_count = (total or 0 for total in totals)
    # This filter bounds the number of candidates, so the top-k selection never runs over the full vocabulary.
    frequent_df = counts.filter(
        (count > total_tokens // (100 * max_common_words))
        & (length(word) <= _COMMON_WORD_BYTES)
    )
    common_counts = materialize(
        frequent_df.orderBy(count.desc(), word).limit(max_common_words)
    ).toArrow()
    log_counts = np.append(np.log10(common_counts["count"].to_numpy() + 0.5), 0)
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        (WordIndex(common_counts["word"].combine_chunks()), log_counts)
    )

    def score_common_words(batch: pa.RecordBatch) -> Columns:
        (word_index, common_log_counts), texts = (
            broadcast_lookup.value,
            Texts.of(batch["text"]).lower_ascii(),
        )
        spans = texts.words()
        (word_ids, rare_words), offsets = word_index.find(texts, spans), spans.bounds
        num_rare_words = reduce_rows(np.add, word_ids < 0, offsets, np.int64)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets) + 1,
            "n_known": np.diff(offsets) - num_rare_words + (end_token_count > 0),
            "log_counts": reduce_rows(np.add, common_log_counts[word_ids], offsets)
            + np.log10(end_token_count + 0.5),
            "rare_words": to_list_array(rare_words, sizes_to_offsets(num_rare_words)),
        }

    texts_df = select_id_and_text(deduplicate_by_id(documents.select("doc_id", "text")))
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, rare_words array<binary>"
    scored_df = materialize(
        map_slices(texts_df, score_common_words, schema, _WORD_SLICE_BYTES)
    )
    rare_word = col("wanted")
    # Join on a hash, which Spark sorts much faster than bytes. BETWEEN checks word equality without adding a join key.
    join_condition = (xxhash64(rare_word) == xxhash64(word)) & rare_word.between(
        word, word
    )
    rare_df = scored_df.select("doc_id", explode("rare_words").alias("wanted")).join(
        counts, join_condition, "left"
    )
    rare_df = rare_df.select(
        "doc_id",
        lit(0),
        count.isNotNull().cast("long"),
        log10(coalesce(count, lit(0)) + 0.5),
    )
    return (
        scored_df.drop("rare_words")
        .union(rare_df)
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (
                F.sum("log_counts")
                - F.sum("n_tokens")
                * float(np.log10(total_tokens + 0.5 * (vocab_size + 1)))
            ).alias("base_score"),
        )
    )
