import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from forgelake.llm import embedding_dedup, jobs
from forgelake.llm.embedding_dedup import find_near_duplicate_vectors
from forgelake.llm.projections import PROJECTIONS, CosineSearch, unit
from tests.llm.corpus import reference_component_roots, stored, table
from tests.support import assert_rows, collect_rows

EMBEDDING_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("vector", pa.string()),
    ]
)


def random_vectors_at_cosine(vectors, cosine, rng):
    """For each input unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    roots = reference_component_roots(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.fixture(scope="module")
def clustered():
    """Build pairs on both sides of the threshold, duplicates, a chain, and a long-tailed dense cluster (1/3 of rows)."""
    rng = np.random.default_rng(4)
    base_vectors = unit(rng.standard_normal((300, 32)))
    dense_cluster = random_vectors_at_cosine(
        base_vectors[[0] * 400], 1 - rng.exponential(0.006, (400, 1)), rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(40):
        chain.append(random_vectors_at_cosine(chain[-1], 0.96, rng))
    return np.vstack(
        [
            base_vectors,
            random_vectors_at_cosine(base_vectors[:150], 0.951, rng),
            random_vectors_at_cosine(base_vectors[150:], 0.949, rng),
            dense_cluster,
            *chain,
            dense_cluster[:50],
        ]
    )


def test_neighbours_and_components_match_brute_force_across_cells_and_tiles(
    spark, spread_out, clustered
):
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(clustered.tolist()), EMBEDDING_SCHEMA),
        recall=1 - 1e-7,
        cell_rows=80,
    )
    assert_rows(result_df, brute_force_dedup(clustered))


def test_detects_dense_cluster(spark, clustered):
    nodes_df = table(spark, enumerate(clustered.tolist()), EMBEDDING_SCHEMA).selectExpr(
        "embedding AS vector"
    )
    (centroid,) = embedding_dedup._find_dense_centroids(
        nodes_df, len(clustered), 0.95, 160
    )
    assert centroid @ clustered[0] > 0.999


@pytest.mark.parametrize("count", [100, 10**6, 10**10])
def test_recall_at_threshold_holds_across_dataset_sizes(count):
    rng = np.random.default_rng(5)
    left = unit(rng.standard_normal((2000, 64)))
    right = random_vectors_at_cosine(left, 0.9501, rng)
    search = CosineSearch.calibrated(count, 0.95, 0.99, 512)
    is_candidate = (
        search.collisions(search.sketches(left), search.sketches(right))
        >= search.min_collisions
    )
    assert (
        (search.cells(left) == search.cells(right)).any(axis=1)
        & is_candidate.diagonal()
    ).mean() > 0.98
    assert is_candidate.mean() < 0.002


@pytest.mark.parametrize("length", [2, 8, 300])
def test_pairs_at_threshold_share_a_cell_regardless_of_dimension(length):
    rng = np.random.default_rng(6)
    left = unit(rng.standard_normal((200, length)))
    right = random_vectors_at_cosine(left, 0.95, rng)
    search = CosineSearch.calibrated(10**6, 0.95, 0.99, 512)
    reseeded = (replace(search, seed=seed) for seed in range(20))
    assert (
        np.mean(
            [
                (trial.cells(left) == trial.cells(right)).any(axis=1)
                for trial in reseeded
            ]
        )
        > 0.99
    )


@pytest.mark.parametrize("threshold", [0.3, 0.95, 0.99999])
def test_sketch_quantization_preserves_collisions(threshold):
    rng = np.random.default_rng(8)
    left = unit(rng.standard_normal((500, 16)))
    right = random_vectors_at_cosine(left, threshold, rng)
    search = CosineSearch.calibrated(len(left), threshold, 0.99, 512)
    projected_distances = np.abs(
        (left - right) @ search._directions(16, PROJECTIONS, 1)
    )
    exact_collisions = (projected_distances <= 1.5 * math.sqrt(2 - 2 * threshold)).sum(
        axis=1
    )
    assert (
        search.collisions(search.sketches(left), search.sketches(right)).diagonal()
        >= exact_collisions
    ).all()


def test_fetches_only_candidate_vectors_once_each(spark):
    rng = np.random.default_rng(9)
    base_vectors = unit(rng.standard_normal((2000, 256)))
    vectors = np.vstack(
        [base_vectors, random_vectors_at_cosine(base_vectors[:50], 0.99, rng)]
    )
    search = CosineSearch.calibrated(len(vectors), 0.95, 0.99, 64)
    nodes = pa.record_batch(
        {
            "node": range(len(vectors)),
            "copies": [1] * len(vectors),
            "vector": list(vectors),
        }
    )
    sketches_df = spark.createDataFrame(
        pa.Table.from_batches(embedding_dedup._sketch_vectors(search, [], [nodes]))
    )
    candidate_ids = [
        row.node
        for row in embedding_dedup._find_candidates(sketches_df, search, 64).collect()
    ]
    assert (
        search.cuts > 3
        and {*range(50), *range(2000, 2050)} <= set(candidate_ids)
        and len(candidate_ids) < 150
    )


def test_calibration_yields_small_cells_with_few_partitionings():
    vectors = np.random.default_rng(7).standard_normal((50_000, 64))
    search = CosineSearch.calibrated(len(vectors), 0.95, 0.99, 512)
    assert (
        search.cuts <= 6 and CosineSearch.calibrated(10**10, 0.95, 0.99, 512).cuts <= 40
    )
    assert (
        np.mean(
            [np.bincount(cell_ids)[cell_ids] for cell_ids in search.cells(vectors).T]
        )
        < 1.5 * 512
    )


def test_job_matches_brute_force(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                stored(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert_rows(jobs.embedding_dedup(spark, sample_dir), brute_force_dedup(vectors))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [2.0, 0.0]),
        (22, [2.0, -0.0]),
        (None, [3.0, 0.1]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
        (32, [5.0, 0.0, 0.1]),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 31]),
        *((vec_id, 4, 20, vec_id == 20) for vec_id, _ in valid_rows),
        (30, 1, 30, True),
        (32, 1, 30, False),
    ]
    assert_rows(
        find_near_duplicate_vectors(table(spark, rows, EMBEDDING_SCHEMA)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(table(spark, [], EMBEDDING_SCHEMA)))
        == []
    )
