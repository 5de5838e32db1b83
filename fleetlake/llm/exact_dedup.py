"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The fingerprint of the bytes ``b`` is ``sum(b[i] * base ** i)`` modulo a prime. Fingerprints compose under
concatenation, ``f(x + y) = f(x) + base ** len(x) * f(y)``, so the chunks of a large document are hashed by separate
tasks and summed by a regular aggregation. Fingerprints only identify candidates, which a byte comparison then verifies.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    translate,
    when,
    xxhash64,
)

from fleetlake.llm.frames import (
    get_rows_with_duplicate_keys,
    join_groups,
    deduplicate_by_id,
    replica_count,
    aggregate_duplicate_keys,
    broadcast_if_small,
)
from fleetlake.llm.tasks import Columns, map_slices
from fleetlake.llm.texts import Texts
from fleetlake.scratch import materialize

# Split each power into three 21-bit limbs so that sums of byte-limb products are exact in floating point.
_LIMB_SHIFTS = (0, 21, 42)
_MAX_CHUNK_BYTES = 1 << (53 - 21 - 8)


@dataclass(frozen=True)
class FingerprintSettings:
    """Fingerprint parameters. They affect the cost of deduplication, but never its result."""

    chunk_bytes: int = 1 << 16
    base: int = 0x1B873593CC9E2D51
    modulus: int = (1 << 61) - 1

    def __post_init__(self) -> None:
        if not 0 < self.chunk_bytes <= _MAX_CHUNK_BYTES:
            raise ValueError(f"chunk_bytes must lie between 1 and {_MAX_CHUNK_BYTES}")

    def term(self, chunk: np.ndarray, offset: int) -> int:
        """Return the contribution of the chunk at byte ``offset`` to its document's fingerprint."""
        sums = _compute_power_limbs(self)[:, : len(chunk)] @ chunk.astype(np.float64)
        value = sum(int(limb) << shift for limb, shift in zip(sums, _LIMB_SHIFTS))
        return value * pow(self.base, offset, self.modulus) % self.modulus


@cache
def _compute_power_limbs(polynomial: FingerprintSettings) -> np.ndarray:
    steps = range(polynomial.chunk_bytes - 1)
    powers = np.array(
        list(
            accumulate(
                steps,
                lambda power, _: power * polynomial.base % polynomial.modulus,
                initial=1,
            )
        )
    )
    return np.array(
        [(powers >> shift) & ((1 << 21) - 1) for shift in _LIMB_SHIFTS], np.float64
    )


def _select_bodies(documents: DataFrame) -> DataFrame:
    body = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return documents.select(col("doc_id").cast("long"), body.alias("body"))


def _split_into_chunks(bodies: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``body`` into (``offset``, ``chunk``) rows. An empty body yields one empty chunk."""
    offsets = sequence(lit(0), greatest(length("body") - 1, lit(0)), lit(chunk_bytes))
    exploded = bodies.withColumn("offset", explode(offsets))
    return exploded.withColumn(
        "chunk", substring("body", col("offset") + 1, chunk_bytes)
    ).drop("body")


def compute_fingerprints(
    documents: DataFrame, polynomial: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``fingerprint`` for each text after ASCII lowercasing. Ids must be unique.

    Single-chunk texts are hashed without a shuffle. Only chunks of longer texts are repartitioned across the cluster.
    """

    def hash_chunks(batch: pa.RecordBatch) -> Columns:
        chunks = Texts.of(batch["chunk"]).lower_ascii()
        terms = [
            polynomial.term(chunks[row], offset)
            for row, offset in enumerate(batch["offset"].to_pylist())
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(chunks.bounds),
            "fingerprint": terms,
        }

    def compute_terms(chunks: DataFrame) -> DataFrame:
        return map_slices(
            chunks, hash_chunks, "doc_id long, n_bytes long, fingerprint long"
        )

    bodies = _select_bodies(documents)
    is_short = length("body") <= polynomial.chunk_bytes
    short_docs = bodies.filter(is_short).select(
        "doc_id", lit(0).alias("offset"), col("body").alias("chunk")
    )
    long_doc_chunks = _split_into_chunks(
        bodies.filter(~is_short), polynomial.chunk_bytes
    ).repartition("doc_id", "offset")
    total = F.sum(col("fingerprint").cast("decimal(20, 0)")) % polynomial.modulus
    combined = (
        compute_terms(long_doc_chunks)
        .groupBy("doc_id")
        .agg(F.sum("n_bytes"), total.cast("long"))
    )
    return compute_terms(short_docs).union(combined)


def _lower_ascii(column_name: str) -> Column:
    return translate(
        decode(column_name, "ISO-8859-1"), ascii_uppercase, ascii_lowercase
    )


def _find_hash_collisions(
    bodies: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the ``doc_id`` of each candidate whose bytes differ from those of its canonical document (``keep_id``).

    Chunks are compared as they stream through a sort-merge join. The canonical document of a large group is replicated
    to spread its duplicates across many tasks and avoid skew.
    """
    replicas = replica_count(bodies.sparkSession).alias("replicas")
    chunks = _split_into_chunks(
        bodies.join(
            broadcast_if_small(candidates.select("doc_id", "keep_id", replicas)),
            "doc_id",
        ),
        chunk_bytes,
    )
    candidate_chunks = chunks.filter("doc_id != keep_id").withColumn(
        "replica", pmod(xxhash64("doc_id"), "replicas")
    )
    canonical_chunks = chunks.filter("doc_id = keep_id").selectExpr(
        "keep_id",
        "offset",
        "chunk AS kept_chunk",
        "explode(sequence(0, replicas - 1)) AS replica",
    )
    is_equal = when(col("chunk") == col("kept_chunk"), True).otherwise(
        _lower_ascii("chunk") == _lower_ascii("kept_chunk")
    )
    pairs = candidate_chunks.join(
        canonical_chunks.hint("merge"), ["keep_id", "offset", "replica"]
    )
    return pairs.filter(~is_equal).select("doc_id").distinct()


def _find_verified_duplicates(
    documents: DataFrame, polynomial: FingerprintSettings
) -> DataFrame:
    """Return ``doc_id`` and ``keep_id`` for every document with a duplicate. Some unique documents may be included.

    Texts that share their canonical document's fingerprint but not its content are regrouped in another pass.
    """
    verified = []
    pending = materialize(compute_fingerprints(documents, polynomial))
    while True:
        keep_id = F.max("doc_id").alias("keep_id")
        candidates = materialize(
            get_rows_with_duplicate_keys(pending, ["fingerprint", "n_bytes"], keep_id)
        )
        collisions = materialize(
            _find_hash_collisions(
                _select_bodies(documents), candidates, polynomial.chunk_bytes
            )
        )
        if collisions.isEmpty():
            return reduce(DataFrame.unionByName, verified, candidates).select(
                "doc_id", "keep_id"
            )
        verified.append(candidates.join(collisions, "doc_id", "left_anti"))
        pending = candidates.join(collisions, "doc_id", "left_semi").select(
            pending.columns
        )


def find_exact_duplicates(
    documents: DataFrame, polynomial: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document.

    Texts are duplicates if their bytes match after ASCII lowercasing; null is treated as empty. Each group keeps the
    document with the largest id. Rows with a null id are dropped, and duplicate ids are resolved by keeping the
    lexicographically greatest text. Empty input returns no rows.
    """
    documents = deduplicate_by_id(documents.select(col("doc_id").cast("long"), "text"))
    duplicates = _find_verified_duplicates(documents, polynomial)
    with_group_size = join_groups(
        duplicates, aggregate_duplicate_keys(duplicates, ["keep_id"]), ["keep_id"]
    )
    keep_id = coalesce("keep_id", "doc_id")
    return (
        documents.select("doc_id")
        .join(with_group_size, "doc_id", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("members", lit(1)).alias("group_size"),
            (keep_id == col("doc_id")).alias("kept"),
        )
    )
