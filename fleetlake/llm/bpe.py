"""A speculative byte-level BPE encoder and the corresponding decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). The encoder therefore proposes tokens for a batch of words by greedy longest match,
validates all adjacent pairs in one vectorized check, and falls back to exact merging only for words that fail.
"""

from __future__ import annotations

import heapq
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from fleetlake.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    find_sorted_indices,
    concat_ranges,
    offsets_to_row_indices,
)
from fleetlake.llm.frames import select_id_and_text
from fleetlake.llm.pieces import (
    PLAIN_WORD_PATTERN,
    PieceEncoder,
    Vocabulary,
    encode_documents,
)
from fleetlake.llm.tasks import Columns, map_slices
from fleetlake.llm.texts import Texts

# The byte-level BPE pre-tokenization pattern, restricted to ASCII text.
_ASCII_WORD_PATTERN = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
)
_NO_MERGE_RANK = np.iinfo(np.int32).max
_DECODED_SCHEMA = "doc_id long, ids array<int>, text string"


class MergeRules:
    """A vocabulary's BPE merge rules, used for exact encoding and for validating adjacent token pairs."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._size = len(vocabulary.tokens)
        left, right, merged = vocabulary.merges.T
        ranks = np.arange(len(merged))
        self._made_at, self._left, self._right = np.full((3, self._size), -1)
        self._made_at[merged], self._left[merged], self._right[merged] = (
            ranks,
            left,
            right,
        )
        if (self._made_at[merged] != ranks).any() or (
            self._made_at[[left, right]] >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, and before it is merged further"
            )
        pair_keys = left * self._size + right
        self._pairs = np.sort(pair_keys)
        self._pair_ranks = np.append(np.argsort(pair_keys), _NO_MERGE_RANK)
        self._rank_of = dict(zip(pair_keys.tolist(), ranks.tolist()))
        self._made = merged.tolist()
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(vocabulary.tokens)
            if len(token) == 1
        }
        if len(byte_to_id) < 256:
            raise ValueError("every byte must be a token")
        self._byte_ids = [byte_to_id[byte] for byte in range(256)]

    def stay_apart(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return True for each token pair whose boundary is not crossed by any merge ranked below ``rank_limit``.

        The merges that built the two tokens are undone in reverse rank order. A rule for the two subtokens at the
        boundary takes precedence if its rank is below that of the merge just undone; ties go to the leftmost pair.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = (
                self._pair_ranks[
                    find_sorted_indices(self._pairs, left * self._size + right)
                ]
                < rank_limit
            )
            is_valid[pending[crosses_boundary]] = False
            unresolved = ~crosses_boundary & (
                (self._made_at[left] >= 0) | (self._made_at[right] >= 0)
            )
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            undo_left = self._made_at[left] > self._made_at[right]
            rank_limit = np.where(
                undo_left, self._made_at[left], self._made_at[right] + 1
            )
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_valid

    def reachable_tokens(self) -> list[int]:
        """Return the ids of tokens that are the encoding of their own bytes. Only these can occur in an encoding."""
        left = self._left[self._made]
        right = self._right[self._made]
        valid_merges = self.stay_apart(left, right, np.arange(len(self._made)))
        reachable = set(self._byte_ids)
        for merged, *parts, is_valid in zip(
            self._made, left.tolist(), right.tolist(), valid_merges
        ):
            if is_valid and reachable.issuperset(parts):
                reachable.add(merged)
        return sorted(reachable)

    def apply(self, word: bytes) -> list[int]:
        """Encode a word exactly, merging the lowest rank first, left to right. A heap keeps this fast for long words."""
        vocab_size = self._size
        get_rank = self._rank_of.get
        end = len(word)
        tokens = [self._byte_ids[byte] for byte in word]
        prev_links = list(range(-1, end))
        next_links = list(range(1, end + 1))
        ranks = (
            get_rank(left * vocab_size + right)
            for left, right in zip(tokens, tokens[1:])
        )
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_links[pos]
            if (
                right_pos == end
                or get_rank(tokens[pos] * vocab_size + tokens[right_pos]) != rank
            ):
                continue
            merged = tokens[pos] = self._made[rank]
            tokens[right_pos] = -1
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (
                prev_pos >= 0
                and (rank := get_rank(tokens[prev_pos] * vocab_size + merged))
                is not None
            ):
                heapq.heappush(heap, (rank, prev_pos))
            if (
                next_pos < end
                and (rank := get_rank(merged * vocab_size + tokens[next_pos]))
                is not None
            ):
                heapq.heappush(heap, (rank, pos))
        return [token for token in tokens if token >= 0]


class TokenTrie:
    """A token trie stored in sorted arrays for vectorized traversal over a batch of words."""

    def __init__(self, token_to_id: dict[bytes, int]) -> None:
        prefixes = sorted(
            {token[:size] for token in token_to_id for size in range(len(token) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        edges = np.array(
            [prefix_to_node[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._edges = np.sort(edges)
        self._targets = np.argsort(edges) + 1
        self._token_at = np.array([token_to_id.get(prefix, -1) for prefix in prefixes])
        self._byte_nodes = np.array(
            [prefix_to_node[bytes([byte])] for byte in range(256)]
        )

    def propose(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens of each word as a ragged array. Words must be non-empty."""
        word_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
        starts = np.arange(len(words.data))
        nodes = self._byte_nodes[words.data]
        match_ids = self._token_at[nodes]
        match_ends = starts + 1
        depth = 1
        while len(starts):
            in_bounds = starts + depth < word_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
            edge_indices = find_sorted_indices(
                self._edges, nodes * 256 + words.data[starts + depth]
            )
            starts = starts[edge_indices >= 0]
            nodes = self._targets[edge_indices[edge_indices >= 0]]
            depth = depth + 1
            is_token = self._token_at[nodes] >= 0
            match_ids[starts[is_token]], match_ends[starts[is_token]] = (
                self._token_at[nodes[is_token]],
                starts[is_token] + depth,
            )
        is_selected = np.zeros(len(words.data), bool)
        starts = words.bounds[:-1]
        while len(starts):
            is_selected[starts] = True
            starts = match_ends[starts[match_ends[starts] < word_ends[starts]]]
        return match_ids[is_selected], np.searchsorted(
            np.flatnonzero(is_selected), words.bounds
        )


class SpeculativeEncoder(PieceEncoder):
    """A BPE encoder whose ids match the tokenizers library without truncation, padding or surrounding special tokens."""

    @cached_property
    def merges(self) -> MergeRules:
        return MergeRules(self.vocabulary)

    @cached_property
    def _matcher(self) -> TokenTrie:
        return TokenTrie(
            {
                self.vocabulary.tokens[token_id]: token_id
                for token_id in self.merges.reachable_tokens()
            }
        )

    @cached_property
    def _added(self) -> re.Pattern[bytes]:
        longest_first = sorted(self.vocabulary.added, key=len, reverse=True)
        return re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})".encode()
        )

    @cached_property
    def _splitter(self) -> ByteLevel:
        return ByteLevel(add_prefix_space=False)

    def speculate(
        self, words: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize greedily and return the tokens, their per-word offsets and the indices of words that fail validation."""
        tokens, offsets = self._matcher.propose(
            Texts.of(pa.array(words, pa.large_binary()))
        )
        word_indices = offsets_to_row_indices(offsets)
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        return (
            tokens,
            offsets,
            np.unique(
                word_indices[
                    pair_starts[
                        ~self.merges.stay_apart(
                            tokens[pair_starts], tokens[pair_starts + 1]
                        )
                    ]
                ]
            ),
        )

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words, piece_offsets, overrides = [], [0], {}
        for piece in pieces:
            for index, segment in enumerate(self._added.split(piece)):
                if index % 2:
                    overrides[len(words)] = [self.vocabulary.added[segment.decode()]]
                    words.append(segment)
                else:
                    words += self._words(segment)
            piece_offsets.append(len(words))
        tokens, offsets, failed_indices = self.speculate(words)
        overrides |= {
            i: self.merges.apply(words[i])
            for i in failed_indices.tolist()
            if i not in overrides
        }
        starts = offsets[:-1].copy()
        sizes = np.diff(offsets)
        override_indices = list(overrides)
        sizes[override_indices] = [len(ids) for ids in overrides.values()]
        starts[override_indices] = (
            len(tokens) + sizes_to_offsets(sizes[override_indices])[:-1]
        )
        tokens = np.append(
            tokens, np.fromiter(chain.from_iterable(overrides.values()), np.int64)
        )
        return (
            tokens[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[piece_offsets],
        )

    def _words(self, segment: bytes) -> list[bytes]:
        """Pre-tokenize a segment. Rare characters use the tokenizers library, as letter classes vary by Unicode version."""
        if segment.isascii():
            return _ASCII_WORD_PATTERN.findall(segment)
        text = segment.decode()
        if PLAIN_WORD_PATTERN.fullmatch(text):
            return [segment]
        return [
            text[start:stop].encode()
            for _, (start, stop) in self._splitter.pre_tokenize_str(text)
        ]


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full text of each document, returning ``doc_id`` and ``ids`` without a shuffle.

    Null or empty text yields no token ids, and added tokens in the text map to their own ids. Null or duplicate
    document ids pass through unchanged.
    """
    return encode_documents(documents_df, SpeculativeEncoder(vocabulary))


def _decode_ids(tokens: pa.Array, id_lists: pa.ListArray) -> list[str]:
    """Decode each list of ids to text. The last entry of ``tokens`` is an empty placeholder for unknown ids."""
    (ids, offsets), unknown_id = from_list_array(id_lists), len(tokens) - 1
    token_bytes = Texts.of(
        tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(np.int32)
        )
    )
    texts = Texts(token_bytes.data, token_bytes.bounds[offsets])
    return [texts[row].tobytes().decode(errors="replace") for row in range(len(texts))]


def _broadcast_tokens(
    spark: SparkSession, vocabulary: Vocabulary
) -> Broadcast[pa.Array]:
    return spark.sparkContext.broadcast(
        pa.array([*vocabulary.tokens, b""], pa.large_binary())
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including added tokens.

    Null and out-of-vocabulary ids are skipped, a null list decodes to an empty string, and invalid UTF-8 bytes
    become replacement characters.
    """
    tokens_bc = _broadcast_tokens(encoded_df.sparkSession, vocabulary)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": batch["ids"],
            "text": _decode_ids(tokens_bc.value, batch["ids"]),
        }

    return map_slices(
        encoded_df.select(col("doc_id").cast("long"), col("ids").cast("array<int>")),
        decode_batch,
        _DECODED_SCHEMA,
    )


def encode_and_decode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in a single pass, using one Python worker per task instead of two."""
    tokens_bc = _broadcast_tokens(documents_df.sparkSession, vocabulary)
    encoder_bc = documents_df.sparkSession.sparkContext.broadcast(
        SpeculativeEncoder(vocabulary)
    )

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids = encoder_bc.value.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "text": _decode_ids(tokens_bc.value, ids),
        }

    return map_slices(
        select_id_and_text(documents_df), round_trip_batch, _DECODED_SCHEMA
    )
