"""Extracts the main text of web pages by classifying their text blocks with a decision tree."""

from __future__ import annotations

from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from fleetlake.llm.arrays import sizes_to_offsets, concat_ranges, offsets_to_row_indices
from fleetlake.llm.decision_tree import Tree, classify, fit_tree
from fleetlake.llm.frames import sanitize_text
from fleetlake.llm.html_blocks import (
    FEATURES,
    Block,
    extract_block_features,
    split_blocks,
)
from fleetlake.llm.html_examples import generate_example_blocks
from fleetlake.llm.tasks import Columns, map_slices

# The minimum leaf size is the number of labelled blocks divided by this, to avoid overfitting to individual blocks.
_MIN_LEAF_DIVISOR = 1000


def _normalize_pages(pages: DataFrame) -> DataFrame:
    return pages.select(
        col("page_id").cast("long"), col("url").cast("string"), sanitize_text("html")
    )


def _extract_blocks_and_features(
    html_column: pa.Array,
) -> tuple[list[Block], np.ndarray, np.ndarray]:
    """Return the blocks of a batch of pages, their feature matrix, and the per-page offsets into both."""
    pages = [split_blocks(page) for page in html_column.to_pylist()]
    features = np.array(
        [row for blocks in pages for row in extract_block_features(blocks)], float
    ).reshape(-1, len(FEATURES))
    return (
        [block for blocks in pages for block in blocks],
        features,
        sizes_to_offsets(np.array(list(map(len, pages)))),
    )


def _fit(rows: list[tuple]) -> Tree:
    samples = np.array(rows, float).reshape(-1, len(FEATURES) + 1)
    return fit_tree(
        samples[:, :-1],
        samples[:, -1] > 0,
        min_leaf=1 + len(samples) // _MIN_LEAF_DIVISOR,
    )


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``position``, ``text`` and features per block, ready to label for a custom classifier."""

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        blocks, features, offsets = _extract_blocks_and_features(batch["html"])
        return {
            "page_id": batch["page_id"].take(offsets_to_row_indices(offsets)),
            "position": concat_ranges(0, np.diff(offsets)),
            "text": [block.text for block in blocks],
            **dict(zip(FEATURES, features.T)),
        }

    schema = f"page_id long, position int, text string, {', '.join(f'{name} double' for name in FEATURES)}"
    return map_slices(_normalize_pages(pages), extract_batch, schema)


def train_block_classifier(labelled_blocks: DataFrame, max_rows: int = 100_000) -> Tree:
    """Fit a decision tree to :func:`extract_page_blocks` rows labelled with a boolean ``is_main`` column.

    Rows with a null feature or label are ignored. Larger inputs are downsampled to ``max_rows`` rows by a hash of
    ``page_id`` and ``position``.
    """
    valid_df = labelled_blocks.dropna(subset=[*FEATURES, "is_main"])
    return _fit(
        valid_df.orderBy(xxhash64("page_id", "position"))
        .select(*FEATURES, "is_main")
        .take(max_rows)
    )


@cache
def default_block_classifier() -> Tree:
    """Return the decision tree trained on the built-in synthetic examples."""
    return _fit(generate_example_blocks())


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Extract the main text of each page, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Main blocks are concatenated in order, separated by a space. The text is empty if the page is null, empty or has
    no main block. Unclosed and unmatched tags are tolerated. Null and duplicate ids and URLs are preserved. No
    shuffle is required.
    """
    tree = default_block_classifier() if tree is None else tree

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        blocks, features, offsets = _extract_blocks_and_features(batch["html"])
        is_main = classify(tree, features)
        main_blocks_by_page = (
            compress(blocks[start:stop], is_main[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        )
        texts = [
            " ".join(block.text for block in main_blocks)
            for main_blocks in main_blocks_by_page
        ]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    return map_slices(
        _normalize_pages(pages),
        extract_batch,
        "page_id long, url string, text string, n_chars long",
    )
