"""Byte-level BPE vocabularies and piecewise text encoding, with a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fleetlake import filesystem
from fleetlake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    to_list_array,
)
from fleetlake.llm.frames import select_id_and_text
from fleetlake.llm.tasks import Columns, map_slices
from fleetlake.llm.texts import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A piece that is one word of Latin, Greek or Cyrillic letters is not split further by the pre-tokenizer.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρά-ώЀ-ҁ]+")

# Each worker's cache uses 32 MB for the hash table and another 32 MB for token IDs.
_TABLE_BITS = 20
_REMEMBERED_IDS = 8 << 20
_KEY_BYTES = 23
# Each piece needs over 100 bytes of temporary arrays, so very long texts are encoded in chunks of this many pieces.
_PIECES_AT_ONCE = 1 << 17

_ASCII_SPACES = b" \t\n\v\f\r"
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = _ASCII_SPACES + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


def byte_alphabet() -> str:
    """Return each byte's vocabulary character. Printable bytes map to themselves and the rest to U+0100 onwards."""
    spare_code_points = count(256)
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 32 else next(spare_code_points))
        for byte in range(256)
    )


def _find_unsupported_features(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "a model other than BPE": model.get("type") != "BPE",
        "a pre-tokenizer other than ByteLevel": pre_tokenizer.get("type")
        != "ByteLevel",
        "no split pattern": not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "a normalizer": config.get("normalizer"),
        **{option: model.get(option) for option in options},
        **{
            flag: any(token[flag] for token in config["added_tokens"])
            for flag in ("single_word", "lstrip", "rstrip")
        },
    }
    return [name for name, present in checks.items() if present]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: the JSON definition, bytes per token ID, ordered merges and added tokens."""

    definition: str
    tokens: tuple[bytes, ...]
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def parse(cls, definition: str) -> Vocabulary:
        """Parse the ``tokenizers`` library's JSON format. Each merge is stored as (left, right, merged) token IDs."""
        config = json.loads(definition)
        if unsupported := _find_unsupported_features(config):
            raise ValueError(
                f"not a plain byte-level BPE tokenizer: it has {', '.join(unsupported)}"
            )
        vocab = config["model"]["vocab"]
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in added
        }
        id_to_bytes |= {token_id: token.encode() for token, token_id in added.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        ).reshape(-1, 3)
        return cls(
            definition,
            tuple(
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ),
            merges,
            added,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load from a Spark-accessible path. Defaults to ``DEFAULT_TOKENIZER`` in the local ``$TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
        return cls.parse(filesystem.read_text(spark, path))


class _PieceCache:
    """Fixed-size, direct-mapped cache of token IDs for short pieces. A hash collision evicts the existing entry.

    Keys contain the piece's raw bytes and length, so lookups have no false positives.
    """

    def __init__(self) -> None:
        self.ids = np.empty(_REMEMBERED_IDS, np.int32)
        self._used = 0
        self._entries = np.zeros((1 << _TABLE_BITS, 4), np.uint64)

    @staticmethod
    def keys(texts: Texts, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        keys = np.zeros((3, len(starts)), np.uint64)
        keys[0] = texts.heads(starts, sizes)
        for limb in (1, 2):
            indices = np.flatnonzero(sizes > 8 * limb)
            keys[limb, indices] = texts.heads(
                starts[indices] + 8 * limb,
                sizes[indices].clip(max=_KEY_BYTES) - 8 * limb,
            )
        keys[2] |= sizes.clip(max=255).astype(np.uint64) << 56
        return keys

    @staticmethod
    def _places(keys: np.ndarray) -> np.ndarray:
        return (
            mix64(keys[0] + (keys[1] + keys[2] * GOLDEN_GAMMA) * GOLDEN_GAMMA)
            >> (64 - _TABLE_BITS)
        ).view(np.int64)

    def make_room(self, needed: int) -> None:
        """Clear the cache if it cannot fit ``needed`` more token IDs, growing the buffer if necessary."""
        if self._used + needed > len(self.ids):
            self._entries[:], self._used = 0, 0
            self.ids = np.empty(max(needed, _REMEMBERED_IDS), np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of cache misses, and each key's offset and length in ``ids`` (valid only for hits)."""
        *cached_keys, packed_spans = self._entries.take(self._places(keys), axis=0).T
        misses = np.flatnonzero(
            (cached_keys[0] ^ keys[0])
            | (cached_keys[1] ^ keys[1])
            | (cached_keys[2] ^ keys[2])
        )
        return (
            misses,
            (packed_spans >> 8).view(np.int64),
            (packed_spans & 255).view(np.int64),
        )

    def add(self, keys: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Cache the token IDs of the given pieces and return each piece's start offset in the buffer."""
        starts = self._used + bounds[:-1]
        self.ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        is_cacheable = keys[2] >> 56 <= _KEY_BYTES
        entries = np.vstack((keys, (starts << 8 | np.diff(bounds)).view(np.uint64)))
        self._entries[self._places(keys)[is_cacheable]] = entries.T[is_cacheable]
        return starts


class PieceEncoder(ABC):
    """Base encoder that splits text at guaranteed token boundaries and delegates uncached pieces to a subclass.

    The pre-tokenizer always splits before the last character of a whitespace run, after it unless it is a space,
    and between a letter and a punctuation mark, so each side can be encoded independently. A split is skipped where
    an added token could span it or follow the whitespace.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        added_tokens = [token.encode() for token in vocabulary.added]

        def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
            return np.isin(np.arange(256), list(byte_values))

        self._is_space = build_byte_mask(set(_ASCII_SPACES).difference(*added_tokens))
        self._is_mark = build_byte_mask(
            set(punctuation.encode()).difference(*added_tokens)
        )
        self._is_letter = build_byte_mask(ascii_letters.encode())
        self._begins_word = ~build_byte_mask(
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        )

    @abstractmethod
    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of each piece as a ragged array."""

    @cached_property
    def _memory(self) -> _PieceCache:
        return _PieceCache()

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text in full as a list of token IDs."""
        texts = Texts.of(column)
        splits = self._cuts(texts)
        chunks = (
            splits[start : start + _PIECES_AT_ONCE + 1]
            for start in range(0, len(splits), _PIECES_AT_ONCE)
        )
        encoded = (
            self._look_up_or_encode(
                Texts(texts.data[chunk[0] : chunk[-1]], chunk - chunk[0])
            )
            for chunk in chunks
        )
        ids, sizes = map(np.concatenate, zip(*encoded))
        return to_list_array(
            ids, sizes_to_offsets(sizes)[np.searchsorted(splits, texts.bounds)]
        )

    def _look_up_or_encode(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count per piece, encoding only cache misses."""
        cache = self._memory
        keys = cache.keys(pieces, pieces.bounds[:-1], np.diff(pieces.bounds))
        cache.make_room(len(pieces.data))
        misses, starts, sizes = cache.find(keys)
        if len(misses):
            uncached = pc.dictionary_encode(pieces.to_arrow().take(misses))
            dict_indices = uncached.indices.to_numpy()
            unique_indices = np.empty(len(uncached.dictionary), np.int64)
            unique_indices[dict_indices] = misses
            ids, bounds = self.encode_pieces(
                uncached.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            starts[misses] = cache.add(keys[:, unique_indices], ids, bounds)[
                dict_indices
            ]
            sizes[misses] = np.diff(bounds)[dict_indices]
        return cache.ids.take(concat_ranges(starts, sizes)), sizes

    def _cuts(self, texts: Texts) -> np.ndarray:
        positions = np.flatnonzero(texts.data < ord("A"))
        lead_byte, prev_byte, curr_byte, next_byte = (
            texts.data.take(positions + shift, mode="clip") for shift in (-2, -1, 0, 1)
        )
        ends_whitespace = self._is_space.take(curr_byte) & self._begins_word.take(
            next_byte
        )
        # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
        follows_letter = self._is_letter.take(prev_byte) | (
            (lead_byte == 0xC3) & (prev_byte & 0x1F != 0x17)
        )
        is_split = np.zeros(len(texts.data) + 1, bool)
        is_split[positions] = ends_whitespace | (
            self._is_mark.take(curr_byte) & follows_letter
        )
        is_split[positions[ends_whitespace & (curr_byte != ord(" "))] + 1] = True
        is_split[texts.bounds[texts.bounds > 0] - 1] = False
        is_split[texts.bounds] = True
        return np.flatnonzero(is_split)


def encode_documents(documents: DataFrame, encoder: PieceEncoder) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, preserving row order without a shuffle.

    Null text is treated as empty and produces no tokens. Null and duplicate document IDs pass through.
    """
    encoder_bc = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": encoder_bc.value.encode(batch["text"]),
        }

    return map_slices(
        select_id_and_text(documents), encode_batch, "doc_id long, ids array<int>"
    )
