"""A small convolutional text classifier in NumPy: hashed word embeddings, filters of several widths, max pooling.

A few discriminative words determine the label of a long text, and with random initialization max pooling needs many
examples to find them. The first channels of each word vector are therefore not trained by gradient descent. The first
holds the word's *evidence*: the maximum naive Bayes log-count ratio (Wang and Manning, 2012) over the word and its
prefixes. The next two cap that value at the highest and second-highest evidence among earlier words in the text, so
that pooling can distinguish a single discriminative word from several.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fleetlake.llm.arrays import (
    sizes_to_offsets,
    factorize,
    find_sorted_indices,
    concat_ranges,
    offsets_to_row_indices,
)
from fleetlake.llm.texts import Texts

# Prefix lengths in bytes. Words with a common prefix share evidence, which generalizes it to inflected forms.
_STEM_BYTES = (4, 5, 6, 7, 8)
# Smoothing pseudo-count: shrinks evidence toward zero as if the word also appeared in this many average texts.
_PRIOR_TEXTS = 10.0
_EVIDENCE_CHANNELS = 3
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    embedding_bits: int = 18
    embedding_size: int = 7
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


class Words(NamedTuple):
    """Texts encoded as a ragged array of indices (``positions``) into a vocabulary of hashes and 8-byte prefixes."""

    hashes: np.ndarray
    heads: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        texts = Texts.of(pc.utf8_lower(column))
        spans = texts.runs(_IS_WORD_BYTE[texts.data] & ~texts.wide_punctuation())
        hashes, word_ids = factorize(texts.hashes(spans))
        span_indices = np.zeros(len(hashes), np.int64)
        span_indices[word_ids] = np.arange(len(word_ids))
        return cls(
            hashes,
            texts.heads(spans.starts[span_indices], spans.sizes[span_indices]),
            word_ids,
            spans.bounds,
        )

    @classmethod
    def concatenate(cls, parts: Iterable[Words]) -> Words:
        parts = list(parts)
        hashes, merged_ids = factorize(np.concatenate([part.hashes for part in parts]))
        prefixes = np.zeros_like(hashes)
        prefixes[merged_ids] = np.concatenate([part.heads for part in parts])
        vocab_offsets = sizes_to_offsets(np.array([len(part.hashes) for part in parts]))
        word_ids = np.concatenate(
            [
                merged_ids[offset + part.positions]
                for offset, part in zip(vocab_offsets, parts)
            ]
        )
        return cls(
            hashes,
            prefixes,
            word_ids,
            sizes_to_offsets(np.concatenate([np.diff(part.bounds) for part in parts])),
        )

    def features(self) -> list[np.ndarray]:
        """Return the evidence features of each distinct word: its hash, followed by each of its prefixes."""
        return [
            self.hashes,
            *(self.heads & np.uint64((1 << 8 * size) - 1) for size in _STEM_BYTES),
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


def _build_evidence_channels(
    evidence: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    # Shift each text's values above those of all previous texts so a single running maximum resets for every text.
    row_shift = offsets_to_row_indices(offsets) * 1024.0
    channels = [evidence]
    while len(channels) < _EVIDENCE_CHANNELS:
        prev_max = (
            np.append(0, np.maximum.accumulate(channels[-1] + row_shift))[:-1]
            - row_shift
        )
        channels.append(np.minimum(channels[-1], prev_max.clip(0)).astype(np.float32))
    return channels


class _Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(self._states, gradients):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**self._steps)) + 1e-6)
            )


class TextCnn:
    """Binary CNN text classifier. Predicts a constant probability until :meth:`fit` is called with both classes."""

    def __init__(
        self, settings: CnnSettings = CnnSettings(), initial_logit: float = 0.0
    ) -> None:
        self.settings = settings
        self._reach = max(settings.filter_widths)
        widths = np.repeat(settings.filter_widths, settings.filters_per_width)
        # Filters are stored as rows of one matrix, with narrower filters zero-padded to the maximum width.
        num_channels = _EVIDENCE_CHANNELS + settings.embedding_size
        self._taps = np.repeat(
            np.arange(self._reach) < widths[:, None], num_channels, axis=1
        )
        self.evidence: list[tuple[np.ndarray, np.ndarray]] = []
        self.embeddings = np.zeros(
            (1 << settings.embedding_bits, settings.embedding_size), np.float32
        )
        self.filters = np.zeros(self._taps.shape, np.float32)
        self.filter_biases = np.zeros(len(widths), np.float32)
        self.output = np.zeros(len(widths), np.float32)
        self.output_bias = np.array([initial_logit], np.float32)

    def probabilities(self, words: Words) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        evidence = np.zeros(len(words.hashes), np.float32)
        for features, (known_features, scores) in zip(words.features(), self.evidence):
            evidence = np.maximum(
                evidence, scores[find_sorted_indices(known_features, features)]
            )
        embedded = self.embeddings.take(self._rows(words.hashes), axis=0).take(
            words.positions, axis=0
        )
        windows, starts = self._windows(
            evidence.take(words.positions), embedded, words.bounds
        )
        feature_maps = self.filters @ windows.T
        sizes = np.diff(words.bounds)
        maxima = np.maximum.reduceat(
            feature_maps, np.column_stack((starts, starts + sizes)).ravel(), axis=1
        )[:, ::2]
        pooled = np.maximum(maxima.T + self.filter_biases, 0)
        return _sigmoid(pooled @ self.output + self.output_bias)

    def fit(self, words: Words, labels: np.ndarray) -> None:
        """Train on texts labeled 0 or 1, minimizing cross-entropy over random mini-batches."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        evidence = self._weigh_evidence(words, labels)
        self.embeddings[:] = rng.normal(0, 0.01, self.embeddings.shape)
        self.filters[:] = rng.normal(0, 0.1, self.filters.shape) * self._taps
        # Initialize every second filter to detect one evidence channel.
        evidence_filters = np.arange(0, len(self.filters), 2)
        self.filters[evidence_filters, evidence_filters % _EVIDENCE_CHANNELS] += 1
        self.output[:] = rng.normal(0, 0.1, len(self.output))
        self.output[evidence_filters], self.filter_biases[evidence_filters] = 0.5, -0.5
        self.output_bias[:] = np.log(labels.mean() / (1 - labels.mean()))
        optimizer = _Adam(
            [self.filters, self.filter_biases, self.output, self.output_bias]
        )
        embedding_ids = self._rows(words.hashes)
        sizes = np.diff(words.bounds)
        for step in range(settings.steps):
            batch = rng.integers(len(labels), size=settings.batch_texts)
            word_ids = words.positions[concat_ranges(words.bounds[batch], sizes[batch])]
            batch_evidence = evidence[np.repeat(labels[batch], sizes[batch]), word_ids]
            gradients = self._backpropagate(
                batch_evidence,
                embedding_ids[word_ids],
                sizes_to_offsets(sizes[batch]),
                labels[batch],
            )
            optimizer.step(
                gradients, settings.learning_rate * (1 - step / settings.steps)
            )

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.settings.embedding_bits)).view(np.int64)

    def _places(self, offsets: np.ndarray) -> np.ndarray:
        """Return word positions after padding the end of each text so that no filter spans two texts."""
        return np.arange(offsets[-1]) + self._reach * offsets_to_row_indices(offsets)

    def _windows(
        self, evidence: np.ndarray, embedded: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened convolution window at each position, and the start position of each text."""
        vectors = np.column_stack(
            (*_build_evidence_channels(evidence, offsets), embedded)
        )
        padded = np.zeros(
            (len(vectors) + self._reach * len(offsets), vectors.shape[1]), np.float32
        )
        padded[self._places(offsets)] = vectors
        windows = sliding_window_view(padded.ravel(), self._taps.shape[1])[
            :: vectors.shape[1]
        ]
        return np.ascontiguousarray(windows), offsets[:-1] + self._reach * np.arange(
            len(offsets) - 1
        )

    def _weigh_evidence(self, words: Words, labels: np.ndarray) -> np.ndarray:
        """Fit the evidence tables and return leave-one-out evidence for training, indexed by label and word.

        Excluding each text from its own counts makes training inputs match those of unseen texts. A prefix's positive
        count excludes its most frequent word in positive texts, so it only has evidence if several words share it.
        """
        positive_rate = labels.mean()

        def log_ratio(neg_counts: np.ndarray, pos_counts: np.ndarray) -> np.ndarray:
            ratio = (pos_counts.clip(0) / positive_rate + _PRIOR_TEXTS) / (
                neg_counts.clip(0) / (1 - positive_rate) + _PRIOR_TEXTS
            )
            return np.where(pos_counts > 1, np.log(ratio).clip(0), 0).astype(np.float32)

        self.evidence = []
        leave_one_out_evidence = np.zeros((2, len(words.hashes)), np.float32)
        word_pos_counts = np.zeros(len(words.hashes), np.int32)
        for features in words.features():
            known_features, feature_ids = np.unique(features, return_inverse=True)
            doc_counts = np.zeros((2, len(known_features)), np.int32)
            for label, word_ids in zip(
                labels, np.split(words.positions, words.bounds[1:-1])
            ):
                doc_counts[label, feature_ids[word_ids]] += 1
            (neg_counts, pos_counts), top_word_counts = doc_counts, np.zeros(
                len(known_features), np.int32
            )
            np.maximum.at(top_word_counts, feature_ids, word_pos_counts)
            if features is words.hashes:
                word_pos_counts = pos_counts[feature_ids]
            pos_counts = pos_counts - top_word_counts
            scores = log_ratio(neg_counts, pos_counts)
            self.evidence.append(
                (
                    known_features[scores > 0],
                    np.append(scores[scores > 0], np.float32(0)),
                )
            )
            scores_by_label = np.stack(
                (
                    log_ratio(neg_counts - 1, pos_counts),
                    log_ratio(neg_counts, pos_counts - 1),
                )
            )
            leave_one_out_evidence = np.maximum(
                leave_one_out_evidence, scores_by_label[:, feature_ids]
            )
        return leave_one_out_evidence

    def _backpropagate(
        self,
        evidence: np.ndarray,
        embedding_ids: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> list[np.ndarray]:
        """Update the embeddings in the windows selected by max pooling, and return all other parameter gradients."""
        windows, starts = self._windows(
            evidence, self.embeddings.take(embedding_ids, axis=0), offsets
        )
        feature_maps = self.filters @ windows.T
        stops = starts + np.maximum(np.diff(offsets), 1)
        max_indices = np.array(
            [
                start + feature_maps[:, start:stop].argmax(axis=1)
                for start, stop in zip(starts, stops)
            ]
        )
        pooled = np.maximum(
            feature_maps[np.arange(len(feature_maps)), max_indices]
            + self.filter_biases,
            0,
        )
        grad_logits = (
            _sigmoid(pooled @ self.output + self.output_bias) - labels
        ) / len(labels)
        grad_maxima = grad_logits[:, None] * self.output * (pooled > 0)

        padded_ids = np.full(len(windows) + self._reach, -1)
        padded_ids[self._places(offsets)] = embedding_ids
        active_ids = padded_ids[max_indices[:, :, None] + np.arange(self._reach)]
        grad_embeddings = (grad_maxima[:, :, None] * self.filters).reshape(
            *active_ids.shape, -1
        )[active_ids >= 0, _EVIDENCE_CHANNELS:]
        np.subtract.at(
            self.embeddings,
            active_ids[active_ids >= 0],
            self.settings.embedding_rate * grad_embeddings,
        )

        grad_filters = (
            np.einsum("tf,tfx->fx", grad_maxima, windows[max_indices]) * self._taps
        )
        return [
            grad_filters,
            grad_maxima.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ]
