"""Jobs on the actor-repository graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.graph import communities, connectivity, forks, influence
from forgelake.graph.links import build_links
from forgelake.silver.loads import ACTIVITY_COLUMNS, load_events
from forgelake.sources.lake import Lake
from forgelake.sources.schemas import PUSH


def collaboration_components(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find the connected components of actors and repositories linked by push events."""
    return connectivity.find_connected_components(_push_links(spark, data_dir, lake))


def collaboration_core(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    degree: int = connectivity.CORE_DEGREE,
) -> DataFrame:
    """Find the k-core of the collaboration graph, which excludes low-degree actors and repositories."""
    return connectivity.find_k_core(_all_links(spark, data_dir, lake), degree)


def collaboration_distance(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute each repository's distance, in shared-contributor hops, from the one with the most contributors."""
    return connectivity.compute_distances_from_hub(_push_links(spark, data_dir, lake))


def author_identities(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Resolve commit author identities by grouping email addresses that share a name."""
    return connectivity.resolve_author_identities(load_events(spark, data_dir, lake))


def repo_influence(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    tolerance: float = influence.TOLERANCE,
) -> DataFrame:
    """Score repositories by PageRank rather than raw event counts."""
    return influence.compute_repo_pagerank(
        _all_links(spark, data_dir, lake), tolerance=tolerance
    )


def repo_communities(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    min_gain: float = communities.MIN_GAIN,
) -> DataFrame:
    """Detect densely connected communities of actors and repositories."""
    return communities.detect_communities(_all_links(spark, data_dir, lake), min_gain)


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every fork through its ancestors to its root repository."""
    return forks.trace_fork_lineage(load_events(spark, data_dir))


def _all_links(spark: SparkSession, data_dir: str, lake: Lake | None) -> DataFrame:
    return build_links(load_events(spark, data_dir, lake, "actor_id", "repo_id"))


def _push_links(spark: SparkSession, data_dir: str, lake: Lake | None) -> DataFrame:
    return build_links(load_events(spark, data_dir, lake, *ACTIVITY_COLUMNS), PUSH)
