"""Word shingle sets, MinHash half-keys and exact Jaccard comparison within bounded blocks."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetlake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    factorize,
    mix64,
    concat_ranges,
    reduce_rows,
    offsets_to_row_indices,
    window_hashes,
)
from fleetlake.llm.texts import Texts

# Cell limit for the dense matrices that are multiplied to count shared shingles.
_MATRIX_CELLS = 1 << 21


class ShingleSets(NamedTuple):
    """Sorted 64-bit hashes of each text's distinct shingles, stored as a ragged array."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, width: int) -> ShingleSets:
        """Build sets of ``width``-word shingles from ASCII-lowercased text.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        texts = Texts.of(column).lower_ascii()
        words = texts.words()
        word_counts = np.diff(words.bounds)
        # Zero-pad between texts so that a short text still fills one shingle.
        starts = words.bounds[:-1] + width * np.arange(len(texts))
        padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
        padded[concat_ranges(starts, word_counts)] = texts.hashes(words)
        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        hashes = mix64(window_hashes(padded, width)[concat_ranges(starts, sizes)])
        offsets = sizes_to_offsets(sizes)
        for row in np.split(hashes, offsets[1:-1]):
            row.sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[offsets[:-1][sizes > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            np.searchsorted(np.flatnonzero(is_first_occurrence), offsets),
        )

    def half_keys(self, num_keys: int, minhashes_per_key: int) -> np.ndarray:
        """Return a row of ``num_keys`` half-keys for each set.

        Two sets with Jaccard similarity J collide on a given key with probability ``J ** minhashes_per_key``.
        """
        keys = np.empty((num_keys, len(self.bounds) - 1), np.uint64)
        multipliers = (mix64(np.arange(num_keys * minhashes_per_key)) | 1).reshape(
            num_keys, minhashes_per_key
        )
        for key_index, (key, key_multipliers) in enumerate(zip(keys, multipliers)):
            key[:] = key_index
            for multiplier in key_multipliers:
                key[:] = key * GOLDEN_GAMMA + reduce_rows(
                    np.minimum, self.values * multiplier, self.bounds
                )
        return keys.T

    def similar_pairs(
        self, probes: np.ndarray, targets: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (probe, target) index pairs whose Jaccard similarity is at least ``threshold``."""
        sizes = np.diff(self.bounds)
        _, shingle_ids = factorize(self.values)
        is_shared = np.bincount(shingle_ids) > 1
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        order = np.argsort(columns)
        rows = offsets_to_row_indices(self.bounds)[is_shared[shingle_ids]][order]
        columns = columns[order]
        overlap = np.zeros((len(probes), len(targets)), np.int64)
        num_columns = int(is_shared.sum())
        chunk_size = 1 + _MATRIX_CELLS // len(sizes)
        for start in range(0, num_columns, chunk_size):
            cells = slice(*np.searchsorted(columns, (start, start + chunk_size)))
            incidence_matrix = np.zeros(
                (len(sizes), min(chunk_size, num_columns - start)), np.float32
            )
            incidence_matrix[rows[cells], columns[cells] - start] = 1
            overlap += (incidence_matrix[probes] @ incidence_matrix[targets].T).astype(
                np.int64
            )
        union = sizes[probes][:, None] + sizes[targets] - overlap
        left, right = np.nonzero(
            overlap * threshold.denominator >= union * threshold.numerator
        )
        return probes[left], targets[right]
