"""Connected components by iterative graph contraction.

Each task contracts its edges into local roots. Roots that share a node become the edges of the next, smaller
graph. Roots are chosen by a hash that changes at every level, which shrinks any graph by a constant factor per
level in expectation, so even a long chain needs only a logarithmic number of levels (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from forgelake.operators.joins import lookup
from forgelake.operators.tasks import Batches, map_batches
from forgelake.sources.scratch import materialize, snapshot

EDGES_PER_BLOCK = 1_000_000


def with_component_id(
    links: DataFrame, node_col: str, via: str, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Add a ``component`` column holding a representative node of each link's connected component.

    Nodes are connected when they share a non-null ``via`` value. ``links`` is read several times and should be
    materialized.
    """
    # Connect all nodes that share a value to one anchor node, so there is only one edge per link.
    anchors = (
        links.filter(col(via).isNotNull())
        .groupBy(via)
        .agg(F.min(node_col).alias("anchor"))
    )
    edges = lookup(links, anchors, [via]).select(node_col, "anchor")
    labels = connected_components(edges, block_size).toDF(node_col, "component")
    return links.join(labels, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK, edge_count: int | None = None
) -> DataFrame:
    """Return ``node`` and ``root`` for each node with an edge to another node. Connected nodes share a root.

    ``edges`` must have two non-null columns of the same type. No task holds much more than ``block_size`` edges at a
    time. Passing ``edge_count`` lets the first level fill its blocks too, and fuller blocks mean fewer levels.
    """
    levels = []
    for level in count():
        contracted = _contract(edges, level, block_size, edge_count)
        assignments = snapshot(contracted, open=count_if(col("root") != col("chosen")))
        levels.append(assignments.rows)
        edge_count = assignments.figures["open"]
        if edge_count == 0:
            break
        edges = assignments.rows.select("root", "chosen").distinct()

    labels = None
    for assignments in reversed(levels):
        roots = assignments.filter("is_first").select("node", "root")
        if labels is not None:
            resolved = roots.join(labels.toDF("root", "final"), "root", "left")
            roots = materialize(
                resolved.select("node", coalesce("final", "root").alias("root"))
            )
        labels = roots
    return labels


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _contract(
    edges: DataFrame, level: int, block_size: int, edge_count: int | None
) -> DataFrame:
    """Return each node's local ``root`` in every block that contains it, and the smallest of these as ``chosen``."""
    edges = edges.toDF("node", "root")
    ends = [
        struct(xxhash64(name, lit(level)).alias("rank"), col(name).alias("id"))
        for name in edges.columns
    ]
    # A node's edges are co-located unless it has so many that rebalancing splits them. They are fully sorted so
    # that a task retried after executor loss produces the same blocks.
    partitioned = (
        edges.filter(col("node") != col("root"))
        .select(greatest(*ends).alias("high"), least(*ends).alias("low"))
        .select("high.id", "low.id", "high.rank", "low.rank")
        .toDF("high", "low", "high_rank", "low_rank")
        .hint("rebalance", "high")
    )
    if edge_count is not None:
        partitioned = partitioned.coalesce(edge_count // block_size + 1)
    partitioned = partitioned.sortWithinPartitions("high_rank", "low_rank")
    # A node has at most one row per block here, regardless of its degree.
    node_window = (
        Window.partitionBy("node")
        .orderBy("root")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return map_batches(
        partitioned, partial(_find_local_roots, block_size), edges.schema
    ).withColumns(
        {
            "chosen": first("root").over(node_window),
            "is_first": row_number().over(node_window) == 1,
        }
    )


def _find_local_roots(block_size: int, batches: Batches) -> Batches:
    for block in _iter_blocks(batches, block_size):
        endpoints = pa.concat_arrays(
            [*block["high"].chunks, *block["low"].chunks]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate(
            [block["high_rank"].to_numpy(), block["low_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        high, low = np.split(np.argsort(rank_order)[codes], 2)
        nodes = nodes.take(rank_order)
        yield pa.record_batch(
            [nodes, nodes.take(find_component_roots(len(nodes), high, low))],
            ["node", "root"],
        )


def _iter_blocks(batches: Batches, block_size: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, block_size):
            buffer.append(batch.slice(start, block_size))
            row_count += buffer[-1].num_rows
            if row_count >= block_size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
