"""Detect near-duplicate embeddings by counting collisions on sorted projections.

Identical vectors are deduplicated before the search. Collisions are counted on compact sketches, one bounded tile of a
cell at a time. Full vectors are sent only to tiles where they belong to a candidate pair, for exact verification. That
step returns per-vector link counts and a spanning forest, so neither candidate pairs nor links are ever shuffled.

A very large group of near-identical vectors would still need an all-pairs comparison, so it is treated as a dense
cluster: the vectors within half the threshold angle of a centroid, which are all linked by the triangle inequality.
Cluster members are compared only with vectors outside the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from forgelake.llm.arrays import flatten_bytes
from forgelake.llm.neighbours import assign_component_ids, group_into_tiles
from forgelake.llm.projections import (
    CosineSearch,
    as_matrix,
    pairwise_cosine_similarity,
    unit,
)
from forgelake.operators.components import find_component_roots
from forgelake.operators.joins import broadcast_if_small, lookup
from forgelake.operators.tasks import Batches, map_batches
from forgelake.sources.scratch import Snapshot, snapshot

CELL_ROWS = 512

# Dense clusters are detected in a sample of this size. Each needs a minimum of sampled rows, which bounds their number.
DENSE_CLUSTER_SAMPLE_SIZE = 2_000
_MIN_SAMPLED_MEMBERS = 5
_ROUNDING_MARGIN = 1e-9

_CELL_KEYS = ["length", "cut", "cell"]
_SKETCH_SCHEMA = (
    "node long, copies long, length int, side int, sketch binary, cells array<long>"
)
_CANDIDATE_SCHEMA = (
    "length int, cut int, cell long, low_strip long, high_strip long, strip long, "
    "node long, side int, sketch binary, cells array<long>"
)
_CANDIDATE_OVERHEAD_BYTES = 200


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    cell_rows: int = CELL_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id with ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    A link is a pair whose double-precision cosine similarity is at least ``threshold``. Each is found with probability
    at least ``recall``, regardless of table size. Null, empty and zero vectors are never linked, nor are vectors with
    null or non-finite elements or pairs with different dimensions. Duplicate rows are all returned and link to each
    other. A component's id is null only if it has no non-null id. Empty input produces empty output.
    """
    vectors_df = embeddings.select(
        col(id_column).alias("id"),
        _valid_vector_or_null(col(vector_column)).alias("vector"),
    )
    distinct_vectors = snapshot(
        vectors_df.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("id").alias("least_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        count=count("*"),
    )
    node_count = distinct_vectors.figures["count"]
    search = CosineSearch.calibrated(node_count, threshold, recall, cell_rows, seed)
    forest = _links(
        distinct_vectors.rows.drop("least_id"), node_count, search, cell_rows
    )

    degrees_df = forest.rows.groupBy("node").agg(F.sum("links").alias("links"))
    # Use a 128-bit hash of the vector as the join key to keep rows small in the remaining joins.
    digest = struct(
        *(xxhash64(lit(half), "vector").alias(half) for half in ("high", "low"))
    ).alias("digest")
    nodes_df = distinct_vectors.rows.select("node", "least_id", "copies", digest)
    components_df = (
        assign_component_ids(
            nodes_df, forest.rows.select("node", "root"), forest.figures["count"]
        )
        .join(degrees_df, "node", "left")
        .selectExpr(
            "digest", "component_id", "coalesce(links, 0) + copies - 1 AS n_links"
        )
    )
    distinct_vectors.discard()
    component_id = coalesce("component_id", "id")
    return lookup(
        vectors_df.select("id", digest), components_df, ["digest"], "left"
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    # Spark orders NaN above infinity.
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite & exists(vector, lambda x: x != 0), vector)


def _links(
    nodes_df: DataFrame, node_count: int, search: CosineSearch, cell_rows: int
) -> Snapshot:
    """Return ``node``-to-``root`` edges. Summed per node, ``links`` counts its linked input rows in other nodes."""
    centres = _find_dense_centroids(
        nodes_df, node_count, search.threshold, 2 * cell_rows
    )
    sketches = snapshot(
        map_batches(
            nodes_df,
            partial(_sketch_vectors, search, centres),
            StructType.fromDDL(_SKETCH_SCHEMA),
        )
    )
    candidates = snapshot(
        _find_candidates(sketches.rows, search, cell_rows),
        bytes=F.sum(8 * size("cells") + _CANDIDATE_OVERHEAD_BYTES),
    )
    links_df = (
        nodes_df.join(
            broadcast_if_small(candidates.rows, candidates.figures["bytes"] or 0),
            "node",
        )
        .groupBy(*_CELL_KEYS, "low_strip", "high_strip")
        .applyInArrow(
            lambda tile: _verify_candidates(tile, search),
            "node long, root long, links long",
        )
    )
    if centres:
        members_df = sketches.rows.filter("side > 0")
        clusters_df = members_df.groupBy("side").agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
        links_df = links_df.union(
            members_df.join(broadcast(clusters_df), "side").selectExpr(
                "node", "root", "rows - copies"
            )
        )
    forest = snapshot(links_df, count=count("*"))
    sketches.discard()
    candidates.discard()
    return forest


def _find_candidates(
    sketches_df: DataFrame, search: CosineSearch, cell_rows: int
) -> DataFrame:
    """Return each sketch once per tile in which it belongs to a candidate pair."""
    schema = StructType.fromDDL(_CANDIDATE_SCHEMA)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.select(schema.names).take(np.union1d(*_candidates(tile, search)))

    members_df = sketches_df.drop("copies").select(
        "*", posexplode("cells").alias("cut", "cell")
    )
    prior_cells_df = members_df.withColumn("cells", F.slice("cells", 1, col("cut")))
    # Cell sizes vary and tiling replicates sketches, so only cells far above the mean size are tiled.
    return group_into_tiles(prior_cells_df, _CELL_KEYS, 2 * cell_rows).applyInArrow(
        filter_candidates, schema
    )


def _find_dense_centroids(
    nodes_df: DataFrame, node_count: int, threshold: float, min_rows: int
) -> list[np.ndarray]:
    """Return centroids of the clusters of linked vectors whose size, estimated from a sample, exceeds ``min_rows``."""
    sample_fraction = min(DENSE_CLUSTER_SAMPLE_SIZE / max(node_count, 1), 1.0)
    is_sampled = pmod(xxhash64("vector"), lit(2**40)) < sample_fraction * 2**40
    centres = []
    for batch in (
        nodes_df.filter(is_sampled)
        .select("vector")
        .toArrow()
        .combine_chunks()
        .to_batches()
    ):
        for _, vectors in _group_by_dimension(batch):
            adjacency = pairwise_cosine_similarity(vectors, vectors) >= threshold
            while (degrees := adjacency.sum(axis=1)).max() > max(
                min_rows * sample_fraction, _MIN_SAMPLED_MEMBERS
            ):
                member_indices = np.flatnonzero(adjacency[degrees.argmax()])
                centres.append(unit(unit(vectors[member_indices]).mean(axis=0)))
                adjacency[:, member_indices] = False
    return centres


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    dimensions = pc.list_value_length(batch["vector"])
    for dimension in dimensions.unique():
        rows = batch.filter(pc.equal(dimensions, dimension))
        yield rows, as_matrix(rows["vector"])


def _sketch_vectors(
    search: CosineSearch, centres: list[np.ndarray], batches: Batches
) -> Batches:
    """Replace each vector with its ``length``, dense cluster id (``side``, 0 for none), ``sketch`` and ``cells``."""
    half_angle_cosine = math.cos(math.acos(search.threshold) / 2) + _ROUNDING_MARGIN
    for batch in batches:
        for rows, vectors in _group_by_dimension(batch):
            cluster_ids = np.zeros(len(vectors), np.int32)
            unit_vectors = unit(vectors)
            for cluster_id, centre in enumerate(centres, 1):
                if len(centre) == vectors.shape[1]:
                    cluster_ids[
                        (cluster_ids == 0)
                        & (unit_vectors @ centre >= half_angle_cosine)
                    ] = cluster_id
            cells = pa.FixedSizeListArray.from_arrays(
                search.cells(vectors).ravel(), search.cuts
            )
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "copies": rows["copies"],
                    "length": pc.list_value_length(rows["vector"]),
                    "side": cluster_ids,
                    "sketch": pa.array(
                        [sketch.tobytes() for sketch in search.sketches(vectors)],
                        pa.binary(),
                    ),
                    "cells": cells.cast(pa.list_(pa.int64())),
                }
            )


def _candidates(tile: pa.Table, search: CosineSearch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs that meet the collision threshold.

    Each pair is counted once: in its shared dense cluster, or else in its tile of the first cut where it shares a cell.
    """
    sketches = (
        flatten_bytes(tile["sketch"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(tile), -1)
    )
    if tile["low_strip"][0] == tile["high_strip"][0]:
        left, right = search.candidates(sketches)
    else:
        in_low_strip = tile["strip"].to_numpy() == tile["low_strip"].to_numpy()
        left, right = search.candidates(sketches[in_low_strip], sketches[~in_low_strip])
        left = np.flatnonzero(in_low_strip)[left]
        right = np.flatnonzero(~in_low_strip)[right]

    cluster_ids = tile["side"].to_numpy()
    keep_mask = (cluster_ids[left] == 0) | (cluster_ids[left] != cluster_ids[right])
    for prior_cells in (
        pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1).T
    ):
        keep_mask &= prior_cells[left] != prior_cells[right]
    return left[keep_mask], right[keep_mask]


def _verify_candidates(tile: pa.Table, search: CosineSearch) -> pa.Table:
    """Verify a tile's candidate pairs. A tile filtered to candidate rows yields the same pairs as the full tile."""
    nodes = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    left, right = _candidates(tile, search)
    is_link = search.verify(as_matrix(tile["vector"].combine_chunks()), left, right)
    left, right = left[is_link], right[is_link]

    degrees = np.bincount(left, row_counts[right], len(nodes)) + np.bincount(
        right, row_counts[left], len(nodes)
    )
    roots = nodes[find_component_roots(len(nodes), left, right)]
    return pa.table(
        {"node": nodes, "root": roots, "links": degrees.astype(np.int64)}
    ).filter(degrees > 0)
