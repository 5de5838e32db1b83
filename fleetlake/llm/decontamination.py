"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Items and documents are converted to templates, and their token windows are joined by hash. Matches with the same offset
between document and item form an *alignment*. An alignment counts only if its slots are filled consistently: a value
repeated in the item has the same replacement throughout, and distinct names stay distinct. Windows are also joined on
their literal tokens, to catch copies whose capitalization, and therefore template, has changed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    flatten,
    least,
    lit,
    size,
    when,
    xxhash64,
)

from fleetlake.llm.arrays import to_list_array, window_hashes
from fleetlake.llm.bit_filter import BitFilter
from fleetlake.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    broadcast_if_small,
    sanitize_text,
)
from fleetlake.llm.tasks import Columns, map_partitions
from fleetlake.llm.templates import TokenType, Tokens
from fleetlake.scratch import materialize

_WINDOWS_SCHEMA = "id long, n_tokens int, position int, window long, values array<long>, slots array<tinyint>"


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for deciding whether a benchmark item contaminates a document.

    Consistent alignments must cover ``min_matched`` of the item's tokens, or all of a shorter item. Items with fewer
    than ``window`` tokens are matched whole, and those with fewer than ``min_item_tokens`` are too short to match.
    An alignment is consistent if at most ``max_conflict_share`` of its slots conflict with the others, which tolerates
    two numbers in an item being equal by chance.
    """

    window: int = 8
    min_matched: int = 13
    min_item_tokens: int = 5
    max_conflict_share: float = 0.1


def _windows(
    texts: DataFrame,
    widths: Sequence[int],
    prefilter: Broadcast[BitFilter] | None = None,
) -> DataFrame:
    """Extract token windows from (``id``, ``text``) rows, keeping those that pass the optional ``prefilter``.

    A template window is emitted only if at least a quarter of its tokens are ordinary words; otherwise any table of
    numbers or list of names would match.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens = Tokens.of(batch["text"])
            for is_template, sequence in (
                (False, tokens.values),
                (True, tokens.template()),
            ):
                for width in widths:
                    hashes = window_hashes(sequence, width)
                    starts = (
                        np.flatnonzero(prefilter.value.may_hold(hashes))
                        if prefilter
                        else np.arange(len(hashes))
                    )
                    rows = np.searchsorted(tokens.bounds, starts, "right") - 1
                    in_bounds = starts + width <= tokens.bounds[rows + 1]
                    rows = rows[in_bounds]
                    token_indices = starts[in_bounds][:, None] + np.arange(width)
                    if is_template:
                        n_slots = np.count_nonzero(tokens.slots[token_indices], axis=1)
                        is_informative = (n_slots > 0) & (4 * n_slots <= 3 * width)
                        rows = rows[is_informative]
                        token_indices = token_indices[is_informative]
                    offsets = width * np.arange(len(rows) + 1)
                    yield {
                        "id": batch["id"].take(rows),
                        "n_tokens": np.diff(tokens.bounds)[rows],
                        "position": token_indices[:, 0] - tokens.bounds[rows],
                        "window": hashes[token_indices[:, 0]].view(np.int64),
                        "values": to_list_array(
                            tokens.values[token_indices].ravel().view(np.int64), offsets
                        ),
                        "slots": to_list_array(
                            tokens.slots[token_indices].ravel(), offsets
                        ),
                    }

    return map_partitions(texts, extract_windows, _WINDOWS_SCHEMA)


def _build_item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Build token windows for each distinct benchmark text, using a hash of the text as its ``id``."""
    texts = (
        benchmark.select(sanitize_text())
        .distinct()
        .select(xxhash64("text").alias("id"), "text")
    )
    windows = _windows(
        texts,
        range(min(settings.min_item_tokens, settings.window), settings.window + 1),
    )
    return windows.filter(size("slots") == least("n_tokens", lit(settings.window)))


def _find_consistent_alignments(
    matches: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return consistent alignments and the item ``positions`` they cover. Collected sets are bounded by item length."""
    tokens = matches.selectExpr(
        "doc_id",
        "item",
        "item_tokens",
        "position - item_position AS shift",
        "item_position",
        "posexplode(arrays_zip(item_slots, item_values, values)) AS (offset, token)",
    ).selectExpr(
        "*",
        "token.item_slots AS slot",
        "token.item_values AS old",
        "token.values AS new",
    )
    is_slot = col("slot") != TokenType.NONE.value
    is_name = col("slot") == TokenType.NAME.value
    position = col("item_position") + col("offset")

    def count_distinct_if(condition: Column, *columns: str | Column) -> Column:
        return size(collect_set(when(condition, xxhash64(*columns))))

    value_conflicts = count_distinct_if(is_slot, "old", "new") - count_distinct_if(
        is_slot, "old"
    )
    name_conflicts = count_distinct_if(is_name, "old", "new") - count_distinct_if(
        is_name, "new"
    )
    alignments = tokens.groupBy("doc_id", "item", "item_tokens", "shift").agg(
        collect_set(position).alias("positions"),
        count_distinct_if(is_slot, position).alias("slots"),
        (value_conflicts + name_conflicts).alias("conflicts"),
        bool_or(col("old") != col("new")).alias("reparameterised"),
    )
    return alignments.filter(
        col("conflicts") <= settings.max_conflict_share * col("slots")
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that contaminates it.

    The columns are ``doc_id``, ``item_id``, ``matched_tokens``, ``item_tokens`` and ``reparameterised``, which is true
    if a slot value differs from the item's. Case, punctuation and whitespace are ignored. Null and empty texts match
    nothing, and the result is empty if either input is. Documents with a null id are dropped, and duplicate ids are
    resolved by keeping the lexicographically greatest text. Duplicate benchmark rows count once.
    """
    items = materialize(_build_item_windows(benchmark, settings))
    widths = sorted(row[0] for row in items.select(size("slots")).distinct().collect())
    prefilter = documents.sparkSession.sparkContext.broadcast(
        BitFilter.of(items, "window")
    )
    texts = select_id_and_text(
        deduplicate_by_id(documents.select("doc_id", "text"))
    ).toDF("id", "text")
    candidates = _windows(texts, widths, prefilter).select(
        col("id").alias("doc_id"), "position", "window", "values"
    )
    items = items.toDF(
        "item", "item_tokens", "item_position", "window", "item_values", "item_slots"
    )
    alignments = _find_consistent_alignments(
        candidates.join(broadcast_if_small(items), "window").repartition("doc_id"),
        settings,
    )
    leaks = alignments.groupBy("doc_id", "item", "item_tokens").agg(
        size(array_distinct(flatten(collect_set("positions")))).alias("matched_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    item_ids = materialize(
        benchmark.select("item_id", xxhash64(sanitize_text()).alias("item")).distinct()
    )
    return (
        leaks.filter(
            col("matched_tokens") >= least("item_tokens", lit(settings.min_matched))
        )
        .join(broadcast_if_small(item_ids), "item")
        .select("doc_id", "item_id", "matched_tokens", "item_tokens", "reparameterised")
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Aggregate :func:`find_leaks` to one row per document id, including uncontaminated documents.

    The columns are ``doc_id``, ``contaminated``, ``matched_items``, ``matched_tokens`` (the maximum over matched items)
    and ``reparameterised`` (true if any match was).
    """
    leaks = (
        find_leaks(documents, benchmark, settings)
        .groupBy("doc_id")
        .agg(
            count("*").alias("matched_items"),
            F.max("matched_tokens").alias("matched_tokens"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    ids = documents.select(col("doc_id").cast("long")).dropna().distinct()
    summary = ids.join(leaks, "doc_id", "left").fillna(0).fillna(False)
    return summary.select(
        "doc_id", (col("matched_items") > 0).alias("contaminated"), *leaks.columns[1:]
    )
