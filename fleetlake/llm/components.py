"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from fleetlake.llm.frames import join_groups
from fleetlake.llm.tasks import Columns, map_partitions
from fleetlake.scratch import materialize

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in the connected component of each node from 0 to ``num_nodes - 1``."""
    parents = np.arange(num_nodes)
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def _build_star_edges(batches: list[pa.RecordBatch]) -> Columns:
    edges = pa.Table.from_batches(batches)
    node_ids, endpoints = np.unique(
        np.stack((edges["node"].to_numpy(), edges["parent"].to_numpy())),
        return_inverse=True,
    )
    parents = node_ids[find_component_roots(len(node_ids), *endpoints.reshape(2, -1))]
    return {
        "node": node_ids[parents != node_ids],
        "parent": parents[parents != node_ids],
    }


def _contract_edges(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity, without shuffling the edges."""

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _build_star_edges(buffer)
                buffer = []
        if buffer:
            yield _build_star_edges(buffer)

    coalesced_df = edges_df.coalesce(1 + edges_df.count() // edges_per_task)
    return map_partitions(
        coalesced_df, contract_partition, "node long, parent long", 16 * edges_per_task
    )


def _compute_degrees(edges_df: DataFrame) -> DataFrame:
    """Return each node's degree (``members``) and smallest parent (``least``, null for roots)."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    return endpoints_df.groupBy("node").agg(
        count("*").alias("members"), F.min("parent").alias("least")
    )


def _rewire_edges(edges_df: DataFrame, degrees_df: DataFrame) -> DataFrame:
    """Link each node's other parents to its smallest parent, then link every node to its parent's smallest parent."""
    joined_df = join_groups(edges_df, degrees_df, ["node"], scatter_by="parent")
    edges_df = materialize(
        joined_df.selectExpr(
            "if(parent = least, node, parent) AS node", "least AS parent"
        ).distinct()
    )
    parent_degrees_df = materialize(
        _compute_degrees(edges_df).withColumnRenamed("node", "parent")
    )
    joined_df = join_groups(edges_df, parent_degrees_df, ["parent"], scatter_by="node")
    return joined_df.select(
        "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node id connected to it. Component roots are omitted.

    ``pairs_df`` has two id columns; self-loops, duplicate edges and rows with a null are ignored. Each task contracts
    its edges locally, and small-star and large-star steps (Kiveris et al., 2014) propagate the result across partitions
    until only stars remain. The edge count never grows, and the iteration count is logarithmic in the longest path.
    """
    endpoints_df = pairs_df.toDF("node", "parent").selectExpr(
        "CAST(node AS long)", "CAST(parent AS long)"
    )
    edges_df = endpoints_df.filter("node != parent")
    while True:
        edges_df = materialize(_contract_edges(materialize(edges_df), edges_per_task))
        degrees_df = _compute_degrees(edges_df)
        if degrees_df.filter("least IS NOT NULL AND members > 1").isEmpty():
            return edges_df.withColumnRenamed("parent", "component")
        edges_df = _rewire_edges(edges_df, materialize(degrees_df))
