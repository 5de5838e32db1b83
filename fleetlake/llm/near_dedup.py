"""Near-duplicate detection using MinHash LSH with tensored banding, verified against full shingle sets.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compute two collections of *half-keys* per document. An LSH bucket key combines one from each (Andoni and Indyk,
   2006; Christiani, 2019), so ``m * m`` hash tables need only the minhashes of ``m``. Bucket keys are built only from
   half-keys shared with another document.
3. Regroup documents in oversized (``crowded``) buckets by their rarest shingles (prefix filtering; Xiao et al., 2008).
   This separates near-duplicates from unrelated documents that share a passage, without losing any matches.
4. Merge groups with the same *pivot* into one *candidate group*, so that every candidate pair falls within a group.
   Compare each member with the pivot. Matching members are already connected, so only unmatched members are compared
   with the whole group, in bounded blocks that each return a spanning forest. No step enumerates all pairs in a group.
5. Compute connected components over the resulting edges.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_union,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetlake.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    find_sorted_indices,
    reduce_rows,
    offsets_to_row_indices,
    to_list_array,
)
from fleetlake.llm.bit_filter import BitFilter
from fleetlake.llm.components import connected_components, find_component_roots
from fleetlake.llm.frames import (
    find_hot_groups,
    select_id_and_text,
    get_rows_with_duplicate_keys,
    join_groups,
    deduplicate_by_id,
    replica_count,
    aggregate_duplicate_keys,
    broadcast_if_small,
)
from fleetlake.llm.shingles import ShingleSets
from fleetlake.llm.tasks import Columns, map_slices
from fleetlake.scratch import materialize

# Each set counts as at least 1 / _SETS_PER_BLOCK of a block, which also bounds the number of sets per block.
_SETS_PER_BLOCK = 1_000


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    ``crowd_size`` and ``block_shingles`` limit the work per task. Larger groups fall back to exact algorithms, so
    neither setting reduces recall.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    halves_per_collection: int = 20
    minhashes_per_half: int = 3
    crowd_size: int = 32
    block_shingles: int = 100_000

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no LSH bucket: 3.5e-5 at the default threshold, 1.2e-6 at 0.8."""
        collection_miss_prob = (
            1 - similarity**self.minhashes_per_half
        ) ** self.halves_per_collection
        return 1 - (1 - collection_miss_prob) ** 2

    def enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets of the given sizes that share ``overlap`` shingles meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size.cast("long") + other_size) * numerator
        )


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    num_half_keys = 2 * settings.halves_per_collection

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of(batch["text"], settings.shingle_words)
        half_keys = (
            sets.half_keys(num_half_keys, settings.minhashes_per_half)
            .ravel()
            .view(np.int64)
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(sets.bounds),
            "digest": [
                hashlib.sha256(row).digest()[:20]
                for row in np.split(sets.values, sets.bounds[1:-1])
            ],
            "halves": to_list_array(
                half_keys, num_half_keys * np.arange(len(batch) + 1)
            ),
        }

    return map_slices(
        texts,
        compute_batch_signatures,
        "doc_id long, n_shingles long, digest binary, halves array<long>",
    )


def _compute_shingle_sets(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = ShingleSets.of(batch["text"], settings.shingle_words)
        shingles = to_list_array(hashes.view(np.int64), offsets)
        return {
            "doc_id": batch["doc_id"],
            "crowded": batch["crowded"],
            "shingles": shingles,
        }

    return map_slices(
        texts, shingle_batch, "doc_id long, crowded boolean, shingles array<long>"
    )


def _buckets(signatures: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``members`` (the bucket size) for LSH buckets with more than one document."""
    half_keys = signatures.select(
        "doc_id", posexplode("halves").alias("number", "half")
    )
    is_left = col("number") < settings.halves_per_collection
    shared_half_keys = (
        get_rows_with_duplicate_keys(half_keys, ["half"])
        .groupBy("doc_id")
        .agg(
            collect_list(when(is_left, col("half"))).alias("lefts"),
            collect_list(when(~is_left, col("half"))).alias("rights"),
        )
    )
    bucket_keys = (
        materialize(shared_half_keys)
        .select("doc_id", "rights", explode("lefts").alias("left"))
        .select("doc_id", "left", explode("rights").alias("right"))
        .select("doc_id", xxhash64("left", "right").alias("key"))
    )
    return get_rows_with_duplicate_keys(bucket_keys, ["key"])


def _group_candidates_by_bucket(
    buckets: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Group candidates in small buckets. Skip buckets with only ``crowded`` documents; prefix filtering covers them."""
    small_buckets = buckets.filter(col("members") <= settings.crowd_size).join(
        candidates, "doc_id"
    )
    grouped = small_buckets.groupBy("key").agg(
        collect_list("doc_id").alias("ids"), bool_and("crowded").alias("covered")
    )
    return grouped.filter(~col("covered")).select(
        array_min("ids").alias("pivot"), explode("ids").alias("doc_id")
    )


def _find_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Materialize each ``shingle`` that occurs in more than one set, with its document frequency as ``members``."""

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, counts = np.unique(
            from_list_array(batch["shingles"])[0], return_counts=True
        )
        return {"shingle": shingles, "members": counts}

    partial_counts = map_slices(
        shingle_sets.select("shingles"), count_shingles, "shingle long, members long"
    )
    return materialize(
        partial_counts.groupBy("shingle")
        .agg(F.sum("members").alias("members"))
        .filter("members > 1")
    )


def _compute_prefixes(shingle_sets: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a matching set.

    ``remaining`` counts the set's shingles that are at least as frequent as the current one. Hot shingles, which
    dominate large duplicate clusters, are broadcast and ranked map-side. Shingles that the bit filter shows to be
    unique to one set are dropped, as are sets with too many of them. Only the rest are joined with their counts.
    """
    shared_shingles = _find_shared_shingles(shingle_sets)
    sort_keys = [("members", "descending"), ("shingle", "ascending")]
    hot_keys = (
        find_hot_groups(shared_shingles)
        .toArrow()
        .sort_by(sort_keys)["shingle"]
        .to_numpy()
    )
    ranks_bc = shingle_sets.sparkSession.sparkContext.broadcast(
        (np.sort(hot_keys), np.append(np.argsort(hot_keys), len(hot_keys)))
    )
    filter_bc = shingle_sets.sparkSession.sparkContext.broadcast(
        BitFilter.of(shared_shingles, "shingle")
    )
    numerator, denominator = settings.threshold.as_integer_ratio()

    def rank_hot_shingles(batch: pa.RecordBatch) -> Columns:
        (hashes, offsets), (sorted_hot_keys, ranks) = (
            from_list_array(batch["shingles"]),
            ranks_bc.value,
        )
        rows = offsets_to_row_indices(offsets)
        hot_indices = find_sorted_indices(sorted_hot_keys, hashes)
        order = np.lexsort((ranks[hot_indices], rows))
        is_hot = hot_indices[order] >= 0
        sizes = np.diff(offsets)[rows]
        hot_cumsum = sizes_to_offsets(is_hot)
        hot_remaining = hot_cumsum[1:] - hot_cumsum[offsets[rows]]
        may_be_shared = filter_bc.value.may_hold(hashes[order])
        max_remaining = np.where(
            is_hot,
            hot_remaining,
            reduce_rows(np.add, may_be_shared, offsets, np.int64)[rows],
        )
        mask = may_be_shared & (max_remaining * denominator >= sizes * numerator)
        columns = {
            "size": sizes,
            "shingle": hashes[order],
            "is_hot": is_hot,
            "remaining": hot_remaining,
        }
        return {"doc_id": batch["doc_id"].take(rows[mask])} | {
            name: values[mask] for name, values in columns.items()
        }

    schema = "doc_id long, size long, shingle long, is_hot boolean, remaining long"
    shingles = materialize(map_slices(shingle_sets, rank_hot_shingles, schema))
    cold_shingles = shingles.filter("NOT is_hot").join(
        broadcast_if_small(shared_shingles), "shingle"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("members"), "shingle")
    )
    cold_shingles = cold_shingles.withColumn(
        "remaining", col("remaining") + frequency_rank
    ).drop("members")
    ranked = shingles.filter("is_hot").unionByName(cold_shingles)
    return ranked.filter(
        col("remaining") * denominator >= col("size") * numerator
    ).drop("is_hot")


def _group_candidates_by_prefix(
    shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Group sets by each shingle in their prefixes.

    The overlap of two sets is bounded by each set's ``remaining`` count at their rarest shared shingle. A group's
    pivot is the set with the highest ``remaining / size``, which in a duplicate cluster is closest to the original.
    """
    size = col("size")
    remaining = col("remaining")
    grouped = get_rows_with_duplicate_keys(
        materialize(_compute_prefixes(shingle_sets, settings)),
        ["shingle"],
        F.min(size).alias("least_size"),
        min_by("doc_id", struct(-remaining / size, "doc_id")).alias("pivot"),
    )
    return grouped.filter(settings.enough(remaining, size, col("least_size"))).select(
        "pivot", "doc_id"
    )


def _compare_with_pivots(
    candidate_groups: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return ``pivot``, ``doc_id``, set ``size`` and ``linked`` (whether it matches the pivot) for each member."""
    group_sizes = materialize(
        candidate_groups.groupBy("pivot").agg(count("*").alias("members"))
    )
    num_replicas = replica_count(candidate_groups.sparkSession)
    pivots = group_sizes.join(
        shingle_sets.toDF("pivot", "pivot_shingles"), "pivot"
    ).select(
        "pivot",
        "pivot_shingles",
        explode(sequence(lit(0), num_replicas - 1)).alias("replica"),
    )
    salted_members = join_groups(candidate_groups, group_sizes, ["pivot"]).withColumn(
        "replica", pmod(xxhash64("doc_id"), num_replicas)
    )
    size = F.size("shingles")
    overlap = F.size(array_intersect("shingles", "pivot_shingles"))
    is_match = settings.enough(overlap, size, F.size("pivot_shingles"))
    pairs = salted_members.join(shingle_sets, "doc_id").join(
        pivots.hint("merge"), ["pivot", "replica"]
    )
    return pairs.select("pivot", "doc_id", size.alias("size"), is_match.alias("linked"))


def _link_unmatched_members(
    comparisons: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare each member that does not match its pivot with all other members of its candidate group.

    Each group is split into a grid of tiles: unmatched members are hash-partitioned across the rows, and all members
    across the columns.
    """
    is_unmatched = ~col("linked")
    block_fraction = greatest(
        col("size") / settings.block_shingles, lit(1 / _SETS_PER_BLOCK)
    )
    members = get_rows_with_duplicate_keys(
        comparisons,
        ["pivot"],
        ceil(F.sum(when(is_unmatched, block_fraction))).alias("n_rows"),
        ceil(F.sum(block_fraction)).alias("n_columns"),
    ).filter(col("n_rows").isNotNull())
    doc_row, doc_column = (
        pmod(xxhash64("doc_id", lit(dim)), dim) for dim in ("n_rows", "n_columns")
    )

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    row_tiles = transform(
        sequence(lit(0), col("n_columns") - 1),
        lambda column: make_tile(doc_row, column),
    )
    column_tiles = transform(
        sequence(lit(0), col("n_rows") - 1), lambda row: make_tile(row, doc_column)
    )
    doc_tiles = when(is_unmatched, array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    tiles = (
        members.join(shingle_sets, "doc_id")
        .withColumn("tile", explode(doc_tiles))
        .select(
            "pivot",
            "tile.*",
            "doc_id",
            "shingles",
            (is_unmatched & (col("tile.row") == doc_row)).alias("is_probe"),
            (col("tile.column") == doc_column).alias("is_target"),
        )
    )

    def find_spanning_edges(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        probes, targets = (
            np.flatnonzero(block[flag_col].to_numpy())
            for flag_col in ("is_probe", "is_target")
        )
        block_sets = ShingleSets(*from_list_array(block["shingles"].combine_chunks()))
        roots = ids[
            find_component_roots(
                len(ids), *block_sets.similar_pairs(probes, targets, settings.threshold)
            )
        ]
        return pa.table({"pivot": roots[roots != ids], "doc_id": ids[roots != ids]})

    return tiles.groupBy("pivot", "row", "column").applyInArrow(
        find_spanning_edges, "pivot long, doc_id long"
    )


def _links(
    texts: DataFrame, representatives: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges between representatives that yield the same connected components as all matching candidate pairs."""
    buckets = materialize(_buckets(representatives, settings))
    in_oversized_bucket = (F.max("members") > settings.crowd_size).alias("crowded")
    candidates = broadcast_if_small(
        materialize(buckets.groupBy("doc_id").agg(in_oversized_bucket))
    )
    shingle_sets = materialize(
        _compute_shingle_sets(texts.join(candidates, "doc_id"), settings)
    )
    candidate_groups = _group_candidates_by_bucket(buckets, candidates, settings).union(
        _group_candidates_by_prefix(shingle_sets.filter("crowded"), settings)
    )
    shingle_sets = shingle_sets.select("doc_id", "shingles").hint("merge")
    candidate_groups = materialize(
        candidate_groups.filter("pivot != doc_id").distinct()
    )
    comparisons = materialize(
        _compare_with_pivots(candidate_groups, shingle_sets, settings)
    )
    return (
        comparisons.filter("linked")
        .select("pivot", "doc_id")
        .union(_link_unmatched_members(comparisons, shingle_sets, settings))
    )


def near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents match if the Jaccard similarity of their shingle sets meets the threshold. ``component_id`` is the
    smallest ID in the document's connected component. Every match is verified against the full sets; the false
    negative rate per pair is given by :meth:`MinHashSettings.miss_probability`.

    Text that is null or contains no words has an empty shingle set and never matches. Rows with a null ID are dropped,
    and duplicate IDs resolve to the row with the lexicographically greatest text. Empty input returns no rows.
    """
    texts = select_id_and_text(deduplicate_by_id(documents.select("doc_id", "text")))
    signatures = materialize(_compute_signatures(texts, settings))
    duplicate_groups = aggregate_duplicate_keys(
        signatures.filter("n_shingles > 0"),
        ["digest"],
        F.min("doc_id").alias("first_id"),
    )
    doc_nodes = join_groups(signatures, duplicate_groups, ["digest"]).withColumn(
        "node", coalesce("first_id", "doc_id")
    )
    components = connected_components(
        _links(texts, doc_nodes.filter("node = doc_id AND n_shingles > 0"), settings)
    )
    # Join components once per duplicate group, so that a heavily duplicated text does not become a skewed join key.
    duplicate_groups = materialize(
        duplicate_groups.withColumnRenamed("first_id", "node").join(
            components, "node", "left"
        )
    )
    component = coalesce("component", "node", "own_component", "doc_id")
    return (
        join_groups(signatures.drop("halves"), duplicate_groups, ["digest"])
        .join(components.toDF("doc_id", "own_component"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == col("doc_id")).alias("kept"),
        )
    )
