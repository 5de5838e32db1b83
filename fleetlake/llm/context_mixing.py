"""A byte-level language model using online logistic context mixing (Mahoney, 2005), implemented in NumPy.

Each byte is predicted bit by bit. For every context order, a hash table of counts from the training corpus gives a
probability. A mixer sums their log-odds, using a weight set that a gate selects from the state of the longest context:
rare, frequent, or frequent with a *confident* prediction. An adaptive probability map (APM) then refines the result.
The mixer and APM are reset for each text and updated on every bit, always after predicting it, so a score is a true
code length and is independent of the other texts being scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from fleetlake.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, factorize, mix64
from fleetlake.llm.texts import Texts

# Sentinel bytes that never occur in UTF-8: one pads the context before a text, the other is predicted as end-of-text.
_START, _END = 0xFE, 0xFF
_HISTORY_BYTES = 7

# Log-odds are quantized to int8 with this many steps per nat.
_STEPS_PER_NAT = 12
# A context's counts are smoothed with this many pseudo-observations of the next lower order's probability.
_BACKOFF_COUNT = np.float32(2)
_FREQUENT_CONTEXT_COUNT = 16
_CONFIDENT_LOG_ODDS = 3.5
# Initial weight ratio between each order and the previous one, for the rare, frequent and confident gates.
_LONGER_CONTEXT_WEIGHTS = (1.5, 4.0, 16.0)
# The APM has one correction for each integer log-odds value from -12 to 12.
_MAP_LEVELS = 25
# Events per lookup batch and texts scored together (one per lane), sized to fit in the CPU cache.
_EVENTS_AT_ONCE = 4096
_LANES = 16
# Log2 of the number of slots in the hash table used to deduplicate events.
_SLOT_BITS = 20
# Number of bit probabilities multiplied before taking a logarithm. The product stays well within float64 range.
_BITS_PER_LOGARITHM = 16

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_SIGNS = 2 * _BITS.astype(np.float32) - 1
# A binary tree of 15 nodes predicts one nibble. These are the four nodes on the path to each nibble value.
_NODES = (16 + np.arange(16)[:, None]) >> (4 - np.arange(4))
# Each nibble value's contribution to the zero and one counts of each node.
_TREE = np.eye(32, dtype=np.float32)[2 * _NODES + _BITS[:16, 4:]].sum(axis=1)


@dataclass(frozen=True)
class MixingSettings:
    """Context orders (ascending, at most 7), update block size and learning rates."""

    orders: tuple[int, ...] = (1, 2, 3, 4)
    block_bits: int = 1024
    mixer_rate: float = 0.0006
    map_rate: float = 0.003

    def __post_init__(self) -> None:
        if (
            not self.orders
            or list(self.orders) != sorted(self.orders)
            or self.orders[-1] > _HISTORY_BYTES
        ):
            raise ValueError(f"orders must ascend and be at most {_HISTORY_BYTES}")
        if self.block_bits < 8 or self.block_bits % 8:
            raise ValueError("a block must hold whole bytes")

    def events(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return events and per-text offsets. An event is a byte or end marker, with its context in the lower bytes."""
        padding = np.tile(
            np.array([_END] + [_START] * _HISTORY_BYTES, np.uint8), len(texts.bounds)
        )
        stream = np.insert(
            texts.data, np.repeat(texts.bounds, _HISTORY_BYTES + 1), padding
        )[1:]
        windows = np.ndarray(len(stream) - _HISTORY_BYTES, "<u8", stream, strides=(1,))[
            stream[_HISTORY_BYTES:] != _START
        ]
        return windows >> 8 * (
            _HISTORY_BYTES - self.orders[-1]
        ), texts.bounds + np.arange(len(texts.bounds))

    def shorten(self, events: np.ndarray, order: int) -> np.ndarray:
        """Truncate each event's context to ``order`` bytes, preserving sort order."""
        return events >> 8 * (self.orders[-1] - order)

    def bytes_of(self, events: np.ndarray) -> np.ndarray:
        return (events >> 8 * self.orders[-1]).astype(np.uint8)

    def halves_of(self, events: np.ndarray) -> np.ndarray:
        """Return the high nibble followed by the low nibble of each event's byte."""
        target_bytes = self.bytes_of(events)
        return np.column_stack((target_bytes >> 4, target_bytes & 15)).ravel()

    def keys(self, events: np.ndarray, order: int) -> np.ndarray:
        """Hash each nibble's context at the given order. The hash is injective, so contexts never collide."""
        target_bytes = self.bytes_of(events)
        nibble_prefix = np.column_stack(
            (np.zeros_like(target_bytes), 16 + (target_bytes >> 4))
        )
        context = self.shorten(events, order) & np.uint64((1 << 8 * order) - 1)
        return mix64((context << 8 | order << 5).repeat(2) | nibble_prefix.ravel())


class Events:
    """An appendable collection of texts, each dictionary-encoded as a ragged row of indices into ``listed``.

    Each hash table slot stores the first event that maps to it, and that event is listed only once. A colliding
    event is listed once per call to :meth:`add`, which adds a little overhead but does not affect results.
    """

    def __init__(self, settings: MixingSettings) -> None:
        self.listed = np.empty(0, np.uint64)
        self._settings = settings
        self._table = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._positions, self._sizes = [], []

    def add(self, texts: Texts) -> None:
        events, offsets = self._settings.events(texts)
        slots = (events * GOLDEN_GAMMA >> 64 - _SLOT_BITS).view(np.int64)
        positions = self._table.take(slots)
        misses = (
            np.flatnonzero(self.listed.take(positions) != events)
            if len(self.listed)
            else slice(None)
        )
        unique_events, codes = factorize(events[misses])
        old_positions = positions[misses]
        new_positions = codes + len(self.listed)
        self._table[slots[misses]] = np.where(
            old_positions < 0, new_positions, old_positions
        )
        positions[misses], self.listed = new_positions, np.append(
            self.listed, unique_events
        )
        self._positions.append(positions)
        self._sizes.append(np.diff(offsets))

    def positions(self) -> np.ndarray:
        self._positions = [np.concatenate(self._positions)]
        return self._positions[0]

    def sizes(self) -> np.ndarray:
        """Return the number of events in each text: one per byte plus the end marker."""
        return np.concatenate(self._sizes)

    def times(self) -> np.ndarray:
        """Return the occurrence count of each listed event."""
        counts = np.zeros(len(self.listed), np.int64)
        for positions in self._positions:
            np.add.at(counts, positions, 1)
        return counts


@dataclass(frozen=True)
class CountTable:
    """Counts of the 16 nibble values following each context, with one row per context, sorted by key."""

    keys: np.ndarray
    counts: np.ndarray

    @cached_property
    def _buckets(self) -> tuple[int, np.ndarray]:
        """The shift that maps a key to its bucket, and each bucket's first row. There are more buckets than rows."""
        shift = 64 - len(self.keys).bit_length()
        sizes = np.bincount(
            (self.keys >> shift).view(np.int64), minlength=1 << 64 - shift
        )
        return shift, np.minimum(sizes_to_offsets(sizes), len(self.keys) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row index, or -1 if absent. Leading bits select a bucket, then the full key is compared."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        shift, bucket_starts = self._buckets
        rows = bucket_starts.take((keys >> shift).view(np.int64))
        pending = np.flatnonzero(
            (self.keys.take(rows) < keys) & (keys <= self.keys[-1])
        )
        while len(pending):
            rows[pending] += 1
            pending = pending[self.keys.take(rows[pending]) < keys[pending]]
        return np.where(self.keys.take(rows) == keys, rows, -1)


def _lookup_counts(keys: np.ndarray, tables: list[CountTable]) -> np.ndarray:
    """Return each key's counts from the first table containing it, or zeros if absent. Each table must be non-empty."""
    if not tables:
        return np.zeros((len(keys), 16), np.float32)
    rows = tables[0].find(keys)
    counts = tables[0].counts.take(rows, axis=0).astype(np.float32, copy=False)
    missing = np.flatnonzero(rows < 0)
    counts[missing] = _lookup_counts(keys[missing], tables[1:])
    return counts


def count_contexts(
    events: np.ndarray, event_counts: np.ndarray, settings: MixingSettings
) -> CountTable:
    """Build a count table from events and their occurrence counts."""
    contexts = np.concatenate(
        [settings.keys(events, order) for order in settings.orders]
    )
    keys, rows = np.unique(contexts, return_inverse=True)
    counts = np.zeros((len(keys), 16), np.int64)
    for order_rows in np.split(rows, len(settings.orders)):
        np.add.at(
            counts.ravel(),
            16 * order_rows + settings.halves_of(events),
            np.repeat(event_counts, 2),
        )
    return CountTable(keys, counts)


class _MixerInputs:
    """Mixer inputs per event: ``rare`` for the rare gate, and ``known`` for the frequent and confident gates.

    Each uint64 packs one input for all eight bits of the event, as one int8 per bit.
    """

    def __init__(self, events: int, n_orders: int) -> None:
        self.rare = np.empty((events, n_orders), np.uint64)
        # These rows are accessed randomly, so align them to a CPU cache line.
        buffer = np.empty(2 * self.rare.size + 8, np.uint64)
        self.known = buffer[-buffer.ctypes.data % 64 // 8 :][
            : 2 * self.rare.size
        ].reshape(events, 2 * n_orders)

    @cached_property
    def has_rare(self) -> np.ndarray:
        return self.rare.any(axis=1)


def _unpack(inputs: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Unpack inputs to shape (lane, input, bit), because products over long rows are much faster."""
    return (
        np.ascontiguousarray(inputs.take(events, axis=0).mT)
        .view(np.int8)
        .astype(np.float32)
    )


class _InputBlock:
    """Mixer inputs for one block of events per lane. Rare-context inputs are skipped for lanes where all are zero."""

    def __init__(self, inputs: _MixerInputs, events: np.ndarray) -> None:
        self._orders = inputs.rare.shape[1]
        self._known = _unpack(inputs.known, events)
        (self._lanes,) = inputs.has_rare.take(events).any(axis=1).nonzero()
        self._rare = (
            _unpack(inputs.rare, events[self._lanes]) if len(self._lanes) else None
        )

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each bit's inputs, using its lane's weights."""
        sums = weights[:, None, self._orders :] @ self._known
        if self._rare is not None:
            sums[self._lanes] += weights[self._lanes, None, : self._orders] @ self._rare
        return sums[:, 0]

    def slope(self, errors: np.ndarray) -> np.ndarray:
        """Return each lane's gradient: the dot product of each input with the per-bit errors."""
        gradient = np.zeros(
            (len(errors), self._orders + self._known.shape[1]), np.float32
        )
        np.vecdot(self._known, errors[:, None], out=gradient[:, self._orders :])
        if self._rare is not None:
            gradient[self._lanes, : self._orders] = np.vecdot(
                self._rare, errors[self._lanes, None]
            )
        return gradient


@dataclass(frozen=True)
class MixingModel:
    """A context mixing model backed by training corpus counts, with contexts split across tables."""

    settings: MixingSettings
    tables: tuple[CountTable, ...]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the code length of each text in bits, including its end marker."""
        events = Events(self.settings)
        events.add(texts)
        return self.code_lengths_of(events)

    def code_lengths_of(self, events: Events) -> np.ndarray:
        """Compute :meth:`code_lengths` from encoded events, looking up each listed event once for all texts."""
        sort_indices = np.argsort(events.listed)
        n_orders = len(self.settings.orders)
        inputs = _MixerInputs(len(sort_indices), n_orders)
        for start in range(0, len(sort_indices), _EVENTS_AT_ONCE):
            batch = sort_indices[start : start + _EVENTS_AT_ONCE]
            inputs.rare[batch], inputs.known[batch] = np.hsplit(
                self._predict(events.listed[batch]), [n_orders]
            )

        event_ids = events.positions()
        sizes = events.sizes()
        nats = np.empty(len(sizes))
        offsets = sizes_to_offsets(sizes)
        for rows in np.split(
            np.argsort(-sizes, kind="stable"), range(_LANES, len(sizes), _LANES)
        ):
            nats[rows] = self._read(inputs, event_ids, offsets[rows], sizes[rows])
        return nats / np.log(2)

    def _bit_counts(
        self, events: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of ones and the total count for the context of each of an event's eight bits."""
        nibbles = self.settings.halves_of(events)
        nodes = (
            16 * np.arange(len(nibbles)).repeat(4)
            + _NODES.take(nibbles, axis=0).ravel()
        ).reshape(-1, 8)
        rows = _lookup_counts(
            self.settings.keys(events, order),
            [table for table in self.tables if len(table.keys)],
        )
        counts = (rows @ _TREE).reshape(-1, 2).take(nodes, axis=0)
        return counts[..., 1], counts[..., 0] + counts[..., 1]

    def _predict(self, events: np.ndarray) -> np.ndarray:
        """Compute mixer inputs for sorted events. Each uint64 packs one input for all eight bits, one byte per bit.

        A bit's inputs are the log-odds of each order, placed in its gate's columns. Positive values favour the
        observed bit. The model is symmetric in 0 and 1, so results are unchanged and :meth:`_read` needs no bit values.
        """
        quantized = np.empty((len(self.settings.orders), len(events)), np.uint64)
        probs = np.full((1, 8), 0.5, np.float32)
        run_ids = np.zeros(len(events), np.int64)
        for order_inputs, order in zip(quantized, self.settings.orders):
            # Events that are identical at this order form a contiguous run, so look up only the first of each run.
            truncated = self.settings.shorten(events, order)
            is_run_start = np.append(True, truncated[1:] != truncated[:-1])
            run_events = events[is_run_start]
            backoff_probs = probs.take(run_ids[is_run_start], axis=0)
            ones, totals = self._bit_counts(run_events, order)
            probs = (
                (ones + _BACKOFF_COUNT * backoff_probs) / (totals + _BACKOFF_COUNT)
            ).clip(3e-5, 1 - 3e-5)
            log_odds = np.log(probs / (1 - probs)) * _SIGNS.take(
                self.settings.bytes_of(run_events), axis=0
            )
            run_ids = np.cumsum(is_run_start) - 1
            order_inputs[:] = (
                np.rint(log_odds * _STEPS_PER_NAT)
                .astype(np.int8)
                .view(np.uint64)
                .take(run_ids)
            )
        is_frequent = totals >= _FREQUENT_CONTEXT_COUNT
        is_confident = is_frequent & (np.abs(log_odds) >= _CONFIDENT_LOG_ODDS)
        gates = (
            np.stack((~is_frequent, is_frequent & ~is_confident, is_confident)).view(
                np.uint64
            )
            * 0xFF
        )
        return (gates.mT.take(run_ids, axis=2) & quantized).reshape(-1, len(events)).T

    def _read(
        self,
        inputs: _MixerInputs,
        event_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return code lengths in nats for texts sorted longest first, updating the mixer and APM after each block."""
        settings = self.settings
        block_bytes = self.settings.block_bits // 8
        order_weights = np.array(_LONGER_CONTEXT_WEIGHTS)[:, None] ** np.arange(
            len(settings.orders)
        )
        prior = (
            order_weights / order_weights.sum(axis=1, keepdims=True) / _STEPS_PER_NAT
        ).astype(np.float32)
        weights = np.tile(prior.ravel(), (len(sizes), 1))
        corrections = np.zeros((len(sizes), _MAP_LEVELS), np.float32)
        middle_levels = ((np.arange(len(sizes)) + 0.5) * _MAP_LEVELS).astype(
            np.float32
        )[:, None]
        nats = np.zeros(len(sizes))
        limit = np.float32(_MAP_LEVELS / 2 - 0.01)
        n_active = len(sizes)
        indices = starts[:, None] + np.arange(min(block_bytes, sizes[0]))
        inverse_probs = np.ones((n_active, 8 * indices.shape[1]))
        for n_blocks, offset in enumerate(range(0, sizes[0], block_bytes), 1):
            while sizes[n_active - 1] <= offset:
                n_active -= 1
            weights = weights[:n_active]
            corrections = corrections[:n_active]
            width = min(block_bytes, sizes[0] - offset)
            block = _InputBlock(
                inputs,
                event_ids[offset:]
                .take(indices[:n_active, :width], mode="clip")
                .astype(np.int64),
            )
            log_odds = block.weighted(weights)
            log_odds.clip(-limit, limit, out=log_odds)
            levels = (
                (log_odds + middle_levels[:n_active]).astype(np.int32).astype(np.int64)
            )
            odds = np.exp(log_odds, out=log_odds)

            gradient = block.slope(1 / (1 + odds))
            # Errors summed over a whole block can produce a step far past the optimal weights. The per-bit log loss
            # has a curvature of at most 1/4, which gives the largest step size that cannot overshoot.
            projection = block.weighted(gradient)
            safe_rate = np.vecdot(gradient, gradient) / np.maximum(
                np.vecdot(projection, projection) / 4, 1e-30
            )
            weights += (
                np.minimum(settings.mixer_rate / _STEPS_PER_NAT**2, safe_rate)[:, None]
                * gradient
            )

            inverse_odds = np.divide(
                np.exp(-corrections).take(levels, mode="wrap"), odds, out=odds
            )
            if sizes[n_active - 1] < offset + width:
                # Mask bits past the end of a text so they add no loss. The lane's updates from them are never used.
                for lane in np.flatnonzero(sizes[:n_active] < offset + width):
                    inverse_odds[lane, 8 * (sizes[lane] - offset) :] = 0
            errors = np.zeros(corrections.shape, np.float32)
            denominator = 1 + inverse_odds
            np.add.at(
                errors.ravel(),
                levels.ravel(),
                np.divide(inverse_odds, denominator, out=denominator).ravel(),
            )
            corrections += (settings.map_rate * (errors - errors[:, ::-1])).clip(
                -0.5, 0.5
            )

            inverse_probs[:n_active, : 8 * width] *= np.add(
                inverse_odds, 1, dtype=float
            )
            if n_blocks % _BITS_PER_LOGARITHM == 0:
                nats[:n_active] += np.log(inverse_probs[:n_active]).sum(axis=1)
                inverse_probs[:n_active] = 1
        return nats + np.log(inverse_probs).sum(axis=1)
