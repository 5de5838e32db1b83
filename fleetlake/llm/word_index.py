"""Vectorized exact-match lookup of words in a fixed vocabulary, without rebuilding a hash table for each batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlake.llm.arrays import GOLDEN_GAMMA
from fleetlake.llm.texts import Spans, Texts

# Longest word, in bytes, that can be packed into two 64-bit integers along with its length.
_PACKED_BYTES = 15


def _pack_words(
    texts: Texts, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word into a (low, high) pair of 64-bit integers, unique for words of up to ``_PACKED_BYTES`` bytes."""
    high = np.minimum(sizes, _PACKED_BYTES + 1).view(np.uint64) << 56
    long_indices = np.flatnonzero(sizes > 8)
    high[long_indices] |= texts.heads(
        starts[long_indices] + 8, np.minimum(sizes[long_indices], _PACKED_BYTES) - 8
    )
    return texts.heads(starts, sizes), high


class WordIndex:
    """Hash index over distinct ``words``, ideally sorted by descending frequency.

    Each slot holds the first short word that hashes to it. Long or colliding words fall back to string comparison.
    """

    def __init__(self, words: pa.Array) -> None:
        vocab = Texts.of(words)
        sizes = np.diff(vocab.bounds)
        low, high = _pack_words(vocab, vocab.bounds[:-1], sizes)
        self._bits = len(vocab).bit_length() + 2
        short_ids = np.flatnonzero(sizes <= _PACKED_BYTES)
        slots, first_indices = np.unique(
            self._slots(low[short_ids], high[short_ids]), return_index=True
        )
        self._entries = np.full(1 << self._bits, -1, np.int32)
        self._entries[slots] = short_ids[first_indices]
        # Empty slots (-1) point to a trailing sentinel whose encoded length cannot match any packed word.
        self._low, self._high = (
            np.append(packed, ~np.uint64(0)) for packed in (low, high)
        )
        fallback_ids = np.setdiff1d(
            np.arange(len(vocab)), short_ids[first_indices], assume_unique=True
        )
        self._other_words = vocab.to_arrow().take(fallback_ids)
        self._other_entries = np.append(fallback_ids, -1)

    def _slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return ((high * GOLDEN_GAMMA + low) * GOLDEN_GAMMA >> 64 - self._bits).view(
            np.int64
        )

    def find(
        self, texts: Texts, spans: Spans
    ) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Return each span's vocabulary index (-1 if not found) and the out-of-vocabulary words in input order."""
        low, high = _pack_words(texts, spans.starts, spans.sizes)
        word_ids = self._entries.take(self._slots(low, high)).astype(np.int64)
        misses = np.flatnonzero(
            (self._low.take(word_ids) != low) | (self._high.take(word_ids) != high)
        )
        words = texts.extract(
            Spans(
                spans.starts[misses],
                spans.sizes[misses],
                np.searchsorted(misses, spans.bounds),
            )
        )
        fallback_indices = (
            pc.index_in(words, self._other_words).fill_null(-1).to_numpy()
        )
        word_ids[misses] = self._other_entries.take(fallback_indices)
        return word_ids, words.filter(fallback_indices < 0)
