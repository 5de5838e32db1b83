"""A size-bounded membership filter that lets tasks drop most non-matching hashes before a join shuffles them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright, shiftrightunsigned

# Allocate 256 to 512 bits per hash, capped at 16 MB. Beyond the cap, the false positive rate increases.
_SPARE_BITS = 8
_MAX_BITS = 27


@dataclass(frozen=True)
class BitFilter:
    """A single-hash Bloom filter: a bitmap indexed by the leading bits of each 64-bit hash in a set."""

    content: np.ndarray

    @classmethod
    def of(cls, materialized_df: DataFrame, hash_col: str) -> BitFilter:
        prefix_bits = min(materialized_df.count().bit_length() + _SPARE_BITS, _MAX_BITS)
        bit_indices_df = materialized_df.select(
            shiftrightunsigned(hash_col, 64 - prefix_bits).alias("bit")
        )
        words_df = bit_indices_df.groupBy(shiftright("bit", 6).alias("word")).agg(
            expr("bit_or(shiftleft(1L, CAST(bit & 63 AS int)))").alias("content")
        )
        words_table = words_df.toArrow()
        bitmap = np.zeros(1 << (prefix_bits - 6), "<i8")
        bitmap[words_table["word"].to_numpy()] = words_table["content"].to_numpy()
        return cls(bitmap.view(np.uint8))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with occasional false positives but no false negatives."""
        bit_indices = (
            hashes.view(np.uint64) >> (65 - (8 * len(self.content)).bit_length())
        ).view(np.int64)
        return (
            (self.content.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7))
            & 1
        ).view(bool)
