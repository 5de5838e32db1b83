"""Stores a tokenized corpus in ORC files, supporting parallel reads for training and point lookups by document.

``shards/`` holds one row per document, in files that cover ascending, disjoint ranges of ``doc_id``. ORC stores token
ids with integer run-length encoding, in stripes that tasks read independently. Stripe statistics, a row index and
Bloom filters on ``doc_id`` let readers skip data that cannot contain the requested documents. ``manifest/`` is written
last and has one row per shard with its file name, document range and offset in the token stream.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exists,
    lit,
    size,
    spark_partition_id,
)
from tokenizers import Tokenizer

from fleetlake.llm.frames import deduplicate_by_id, broadcast_if_small
from fleetlake.llm.pieces import (
    PLAIN_WORD_PATTERN,
    PieceEncoder,
    Vocabulary,
    byte_alphabet,
    encode_documents,
)

_SHARD_SCHEMA = "doc_id long, shard int, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = "shard int, file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"


class LibraryEncoder(PieceEncoder):
    """Encodes each new piece with the ``tokenizers`` library. Plain words are passed directly to its BPE model."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = self._tokenizer
        alphabet = byte_alphabet()
        bpe_tokenize = tokenizer.model.tokenize
        get_id = attrgetter("id")
        token_ids, offsets = [], [0]
        for piece in pieces:
            if PLAIN_WORD_PATTERN.fullmatch(text := piece.decode()):
                token_ids += map(
                    get_id,
                    bpe_tokenize(codecs.charmap_decode(piece, "strict", alphabet)[0]),
                )
            else:
                token_ids += tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(token_ids))
        return np.array(token_ids, np.int32), np.array(offsets)


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Stripes are the unit of parallel reads; a lookup reads at least ``index_stride`` rows."""

    stripe_bytes: int = 32 << 20
    index_stride: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # This format version uses integer run-length encoding v2 (RLEv2), which supports bit packing.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.row.index.stride": self.index_stride,
            "orc.rows.between.memory.checks": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes a tokenized corpus stored in a single folder."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        layout: OrcLayout = OrcLayout(),
    ) -> None:
        """Tokenize each text without truncation, append ``end_id`` and write the token ids sorted by ``doc_id``.

        The store must not already exist. There is at most one shard per shuffle partition. Null or empty texts are
        stored as just ``end_id``. Rows with a null id are dropped, and rows sharing an id are deduplicated by keeping
        the maximum text. Empty input produces an empty store.
        """
        deduplicated = deduplicate_by_id(
            documents.select(col("doc_id").cast("long"), "text")
        )
        # Sort before encoding: texts are smaller than their token ids, and range partitioning reads its input twice.
        sorted_docs = deduplicated.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id"
        )
        encoded_docs = encode_documents(sorted_docs, LibraryEncoder(vocabulary)).select(
            "doc_id",
            spark_partition_id().alias("shard"),
            (size("ids") + 1).cast("long").alias("n_tokens"),
            concat("ids", array(lit(end_id))).alias("ids"),
        )
        encoded_docs.write.options(maxRecordsPerFile=0, **layout.options()).orc(
            f"{self.folder}/shards"
        )
        shard_stats = (
            self._shards()
            .select("*", "_metadata.file_name")
            .groupBy("shard")
            .agg(
                F.max("file_name").alias("file"),
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        shard_stats.withColumn("start", start_offset).write.orc(
            f"{self.folder}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return each shard's document range, document and token counts, and global token offset (``start``)."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).orc(f"{self.folder}/manifest")

    def read(self) -> DataFrame:
        """Read ``doc_id``, ``n_tokens`` and ``ids``. Filters on ``doc_id`` are pushed down to the ORC indexes."""
        return self._shards().drop("shard")

    def lookup(self, doc_ids: Sequence[int]) -> DataFrame:
        """Return the :meth:`read` rows for ``doc_ids``, pruning shards whose range contains none of them."""
        requested_ids = lit(list(doc_ids)).cast("array<long>")
        any_id_in_range = exists(
            requested_ids,
            lambda doc_id: doc_id.between(col("first_doc_id"), col("last_doc_id")),
        )
        paths = [
            f"{self.folder}/shards/{shard.file}"
            for shard in self.manifest().filter(any_id_in_range).collect()
        ]
        return (
            self.spark.read.schema(_SHARD_SCHEMA)
            .orc(paths)
            .filter(col("doc_id").isin(list(doc_ids)))
            .drop("shard")
        )

    def positions(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset) and ``n_tokens`` without reading the ``ids`` column."""
        shard_offsets = broadcast_if_small(self.manifest().select("shard", "start"))
        offset_in_shard = F.sum("n_tokens").over(
            Window.partitionBy("shard").orderBy("doc_id")
        ) - col("n_tokens")
        with_offsets = (
            self._shards()
            .drop("ids")
            .withColumn("within", offset_in_shard)
            .join(shard_offsets, "shard")
        )
        return with_offsets.select(
            "doc_id", (col("start") + col("within")).alias("start"), "n_tokens"
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).orc(f"{self.folder}/shards")
