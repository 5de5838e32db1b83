"""Removes duplicate passages using content-defined chunking with a gear rolling hash.

A chunk boundary is placed before each word where the gear hash of the preceding bytes is the minimum of some window of
``chunk_words`` words; each run of whitespace is hashed as a single space. Boundaries depend only on nearby words, so an
insertion does not shift boundaries elsewhere, and no chunk exceeds ``chunk_words``. Chunks are deduplicated by digest.
Because short chunks can match by chance, each digest also covers the following chunks until it spans ``seed_words``
words. Such a span of whole chunks is called a *seed*.

Runs of duplicate seeds covering at least ``min_words`` consecutive words are removed. A shorter run may still belong to
a duplicate of that length whose ends fall inside chunks, so only these runs get a sliding-window comparison of the
surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    struct,
)

from fleetlake.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    mix64,
    concat_ranges,
    reduce_rows,
    offsets_to_row_indices,
    to_list_array,
    window_hashes,
)
from fleetlake.llm.frames import (
    select_id_and_text,
    join_groups,
    join_many_groups,
    deduplicate_by_id,
    semi_join_documents,
    aggregate_duplicate_keys,
)
from fleetlake.llm.tasks import Columns, map_slices
from fleetlake.llm.texts import Spans, Texts
from fleetlake.scratch import materialize
from fleetlake.session import configured

# A span row holds a content key (digest and byte length), its start and exclusive end word indices, and whether the
# same content occurs earlier in the same document.
_DEDUP_KEY = ["digest", "letters"]
_SPANS_SCHEMA = (
    "doc_id long, digest long, letters int, start int, end int, again boolean"
)
# Without this setting, completed shuffle files stay on disk until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_GEAR = mix64(np.arange(256)).astype(np.uint16)


@dataclass(frozen=True)
class ChunkingSettings:
    """Minimum duplicate length, maximum chunk size, and whether to also deduplicate within each document."""

    min_words: int = 50
    chunk_words: int = 12
    within_documents: bool = False

    def __post_init__(self) -> None:
        if self.seed_words < 1:
            raise ValueError(
                f"chunks of {self.chunk_words} words are too long to find repeats of {self.min_words}"
            )

    @property
    def seed_words(self) -> int:
        """Number of words in any duplicate guaranteed to lie between context-independent boundaries (20 by default)."""
        hash_window_words = _GEAR.itemsize * 8 // 2
        return self.min_words - 2 * (self.chunk_words - 1) - hash_window_words


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``h = (h << 1) + GEAR[byte]`` at each byte. The 16-bit hash depends only on the last 16 bytes."""
    hashes = _GEAR[data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _reduce_sliding_windows(
    ufunc: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    reduced = values[: len(values) - width + 1].copy()
    for offset in range(1, width):
        ufunc(reduced, values[offset : offset + len(reduced)], out=reduced)
    return reduced


def find_chunk_boundaries(texts: Texts, words: Spans, chunk_words: int) -> np.ndarray:
    """Return the index of each chunk's first word, followed by the total word count. Each text starts a new chunk."""
    padding = chunk_words - 1
    word_texts = Texts.of(texts.extract(words))
    row_indices = offsets_to_row_indices(words.bounds)
    # Prefix each text with spaces and pad its hashes with high sentinels so adjacent texts don't affect its boundaries.
    space_positions = np.append(
        word_texts.bounds[:-1], np.repeat(word_texts.bounds[words.bounds[:-1]], 16)
    )
    normalized = np.insert(word_texts.data, space_positions, ord(" "))
    word_ends = word_texts.bounds[1:] + np.arange(len(word_texts))
    positions = np.arange(len(word_ends)) + padding * (row_indices + 1)
    padded_hashes = np.full(
        len(word_ends) + padding * (len(texts) + 2), 1 << 16, np.int32
    )
    padded_hashes[positions] = gear_hashes(normalized)[
        word_ends + 16 * (row_indices + 1)
    ]
    max_window_min = _reduce_sliding_windows(
        np.maximum,
        _reduce_sliding_windows(np.minimum, padded_hashes, chunk_words),
        chunk_words,
    )
    is_boundary = np.append(
        False, max_window_min[positions - padding] == padded_hashes[positions]
    )
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def _build_span_rows(
    part: pa.RecordBatch,
    words: Spans,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: np.ndarray,
) -> Columns:
    """Build ``_SPANS_SCHEMA`` rows for word spans in a slice. The spans must be sorted by position."""
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    byte_offsets = sizes_to_offsets(words.sizes)
    _, first_indices, group_ids = np.unique(
        digests + mix64(row_indices), return_index=True, return_inverse=True
    )
    return {
        "doc_id": part["doc_id"].take(row_indices),
        "digest": digests.view(np.int64),
        "letters": byte_offsets[ends] - byte_offsets[starts],
        "start": starts - words.bounds[row_indices],
        "end": ends - words.bounds[row_indices],
        "again": starts >= ends[first_indices[group_ids]],
    }


def _extract_seeds(part: pa.RecordBatch, settings: ChunkingSettings) -> Columns:
    """Extract one seed starting at each chunk, plus one aligned to the end of each text."""
    texts = Texts.of(part["text"])
    words = texts.words()
    boundaries = find_chunk_boundaries(texts, words, settings.chunk_words)
    text_ends = words.bounds[1:]
    chunk_digests = reduce_rows(
        np.add,
        mix64(
            texts.hashes(words) + concat_ranges(0, np.diff(boundaries)).view(np.uint64)
        ),
        boundaries,
    )

    start = np.append(
        np.arange(len(boundaries) - 1),
        np.searchsorted(boundaries, text_ends - settings.seed_words, "right") - 1,
    )
    stop = np.searchsorted(
        boundaries, np.append(boundaries[:-1] + settings.seed_words, text_ends)
    )
    start, stop = np.divmod(
        np.unique(
            (start * len(boundaries) + stop)[(start >= 0) & (stop < len(boundaries))]
        ),
        len(boundaries),
    )
    in_same_text = (
        boundaries[stop]
        <= text_ends[np.searchsorted(text_ends, boundaries[start], "right")]
    )
    start = start[in_same_text]
    stop = stop[in_same_text]
    terms = mix64(
        chunk_digests[concat_ranges(start, stop - start)]
        + concat_ranges(0, stop - start).view(np.uint64)
    )
    return _build_span_rows(
        part,
        words,
        boundaries[start],
        boundaries[stop],
        reduce_rows(np.add, terms, sizes_to_offsets(stop - start)),
    )


def _unpack_spans(
    part: pa.RecordBatch, words: Spans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the ``starts`` and ``ends`` columns into row indices and slice-relative start and end word indices."""
    (starts, offsets), (ends, _) = from_list_array(part["starts"]), from_list_array(
        part["ends"]
    )
    row_indices = offsets_to_row_indices(offsets)
    return (
        row_indices,
        starts + words.bounds[row_indices],
        ends + words.bounds[row_indices],
    )


def _get_span_windows(part: pa.RecordBatch, width: int) -> Columns:
    """Return every window of ``width`` words that contains one of the input spans."""
    texts = Texts.of(part["text"])
    words = texts.words()
    row_indices, starts, ends = _unpack_spans(part, words)
    min_starts = np.maximum(ends - width, words.bounds[row_indices])
    max_starts = np.minimum(starts, words.bounds[row_indices + 1] - width)
    starts = np.unique(
        concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))
    )
    return _build_span_rows(
        part,
        words,
        starts,
        starts + width,
        window_hashes(texts.hashes(words), width)[starts],
    )


def _remove_spans(part: pa.RecordBatch) -> Columns:
    texts = Texts.of(part["text"])
    words = texts.words()
    _, start_words, end_words = _unpack_spans(part, words)
    coverage_deltas = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(coverage_deltas, words.starts[start_words], 1)
    np.subtract.at(coverage_deltas, (words.starts + words.sizes)[end_words - 1], 1)
    is_duplicate = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    spans = texts.runs(is_duplicate)
    removed_bytes = reduce_rows(np.add, spans.sizes, spans.bounds)
    starts = spans.starts - texts.bounds[offsets_to_row_indices(spans.bounds)]
    ends = starts + spans.sizes
    return {
        "doc_id": part["doc_id"],
        "text": Texts(
            texts.data[~is_duplicate], texts.bounds - sizes_to_offsets(removed_bytes)
        ).to_arrow(),
        "removed_bytes": removed_bytes,
        "removed_spans": to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), spans.bounds
        ),
    }


def _find_duplicate_spans(spans: DataFrame, settings: ChunkingSettings) -> DataFrame:
    """Materialize the spans with duplicate content. ``is_later`` flags occurrences to remove in favor of the first."""
    is_later = (col("doc_id") > col("owner")) | (
        col("again") & lit(settings.within_documents)
    )
    with configured(spans.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicate_groups = aggregate_duplicate_keys(
            spans, _DEDUP_KEY, F.min("doc_id").alias("owner")
        )
        # This join recomputes the spans, which is cheaper than materializing a corpus-sized table.
        joined = join_many_groups(spans, duplicate_groups, _DEDUP_KEY).filter(
            "members IS NOT NULL"
        )
        return materialize(
            joined.select(
                "doc_id",
                "digest",
                "members",
                "start",
                "end",
                is_later.alias("is_later"),
            )
        )


def _runs(seeds: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping seeds within each document, collecting their duplicate ``groups``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = seeds.withColumn("begins", col("start") > prev_max_end).withColumn(
        "run", count_if("begins").over(doc_window)
    )
    groups = collect_set(struct("digest", "members")).alias("groups")
    return with_run_ids.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), groups
    )


def _join_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    span_arrays = spans_by_doc.selectExpr(
        "doc_id", "spans.start AS starts", "spans.end AS ends"
    )
    return texts.join(span_arrays.hint("merge"), "doc_id", "left")


def remove_duplicate_passages(
    documents: DataFrame, settings: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_bytes`` and ``removed_spans`` (byte offsets) per document.

    A passage is kept in the document with the smallest id and removed from the others. Every duplicate of ``min_words``
    words is detected, regardless of whitespace differences. Only whole, duplicated words are removed, in runs of at
    least ``min_words``. In a long duplicate, words before the first chunk boundary and after the last may remain.

    Null texts become empty strings. Rows with a null id are dropped, and rows sharing an id are deduplicated by keeping
    the maximum text. Empty input produces no rows.
    """
    texts = select_id_and_text(deduplicate_by_id(documents.select("doc_id", "text")))
    seeds = _find_duplicate_spans(
        map_slices(texts, lambda part: _extract_seeds(part, settings), _SPANS_SCHEMA),
        settings,
    )
    runs = materialize(_runs(seeds.filter("is_later")))
    meets_min_length = col("end") - col("start") >= settings.min_words

    candidate_groups = materialize(
        runs.filter(~meets_min_length).select(inline("groups")).distinct()
    )
    candidate_spans = materialize(
        join_groups(seeds.drop("members"), candidate_groups, ["digest"]).filter(
            "members IS NOT NULL"
        )
    )
    candidate_docs = _join_spans(
        semi_join_documents(
            texts, materialize(candidate_spans.select("doc_id").distinct())
        ),
        candidate_spans,
    )
    windows = _find_duplicate_spans(
        map_slices(
            candidate_docs,
            lambda part: _get_span_windows(part, settings.min_words),
            _SPANS_SCHEMA,
        ),
        settings,
    )

    span_columns = ["doc_id", "start", "end"]
    spans_to_remove = (
        runs.filter(meets_min_length)
        .select(span_columns)
        .union(windows.filter("is_later").select(span_columns))
    )
    schema = "doc_id long, text string, removed_bytes long, removed_spans array<struct<start: int, end: int>>"
    return map_slices(_join_spans(texts, spans_to_remove), _remove_spans, schema)
