"""Represents a text column as a contiguous byte array for vectorized word splitting and hashing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetlake.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64, concat_ranges

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Spans(NamedTuple):
    """Ordered byte ranges. The spans of text ``i`` are at indices ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes with row offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column. Nulls are treated as empty texts."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.data[self.bounds[row] : self.bounds[row + 1]]

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower_ascii(self) -> Texts:
        """Return the texts with ASCII letters lowercased and all other bytes unchanged."""
        is_upper = (self.data - ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * 32, self.bounds)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes within each text where ``mask`` is true."""
        prev_mask = np.append(False, mask)
        current_mask = np.append(mask, False)
        continues_run = prev_mask & current_mask
        continues_run[self.bounds] = False
        starts = np.flatnonzero(current_mask ^ continues_run)
        return Spans(
            starts,
            np.flatnonzero(prev_mask ^ continues_run) - starts,
            np.searchsorted(starts, self.bounds),
        )

    def words(self) -> Spans:
        """Return word spans, splitting on spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
        return self.runs((self.data != ord(" ")) & ((self.data - ord("\t")) > 4))

    def wide_punctuation(self) -> np.ndarray:
        """Return a byte mask for U+0080-U+00BF and U+2000-U+207F: typographic spaces, quotes, dashes and symbols."""
        data = self.data
        mask = np.zeros(len(self.data), bool)
        lead_indices = np.flatnonzero(data == 0xE2)
        mask[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = True
        mask[lead_indices[data[lead_indices + 1] <= 0x81][:, None] + np.arange(3)] = (
            True
        )
        return mask

    def extract(self, spans: Spans) -> pa.LargeBinaryArray:
        """Extract the bytes of each span. Spans must not overlap."""
        offsets = np.append(
            np.column_stack((spans.starts, spans.starts + spans.sizes)), len(self.data)
        )
        return (
            Texts(self.data, offsets).to_arrow().take(np.arange(0, len(offsets) - 1, 2))
        )

    @cached_property
    def _octets(self) -> np.ndarray:
        return np.ndarray(
            len(self.data) + 1,
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

    def heads(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return up to eight leading bytes of each span as a little-endian integer."""
        return self._octets[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents."""
        starts, sizes, _ = spans
        hashes = mix64(
            self.heads(starts, sizes) + sizes.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_indices = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_indices] - 1) // 8
        span_indices = np.repeat(long_indices, extra_blocks)
        block_offsets = 8 * concat_ranges(1, extra_blocks)
        block_hashes = mix64(
            mix64(
                self.heads(
                    starts[span_indices] + block_offsets,
                    sizes[span_indices] - block_offsets,
                )
            )
            + block_offsets.astype(np.uint64)
        )
        hashes[long_indices] = mix64(
            hashes[long_indices]
            + np.add.reduceat(block_hashes, sizes_to_offsets(extra_blocks)[:-1])
        )
        return hashes
