"""Community detection on the actor-repository graph by greedy modularity optimization.

Each iteration assigns every actor to its best community, then every repository, and then merges whole communities
(following Barber, 2007, and Liu and Murata, 2010). The graph is bipartite, so all nodes of one kind can be reassigned
in parallel. Ties are broken by the smallest id, which makes the result deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, struct, when, xxhash64

from forgelake.operators.joins import Joiner, lookup, repeated_lookup
from forgelake.operators.ranking import first_per_key
from forgelake.sources.scratch import materialize, snapshot

MIN_GAIN = 0.04


class _CommunityAssignment(NamedTuple):
    """Actor and repository nodes with their ``link_count`` and ``community``, and the resulting modularity."""

    actors: DataFrame
    repos: DataFrame
    modularity: float


def detect_communities(links: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return each node's degree and community, iterating until the modularity gain is at most ``min_gain``."""
    actors, repos = (
        links.groupBy(key).agg(F.count("*").alias("link_count"))
        for key in ("actor_id", "repo_id")
    )
    with_degrees = lookup(links, actors.toDF("actor_id", "actor_links"), ["actor_id"])
    graph = snapshot(
        lookup(with_degrees, repos.toDF("repo_id", "repo_links"), ["repo_id"]),
        size=F.count("*"),
    )
    links, num_links = graph.rows, max(graph.figures["size"], 1)

    with repeated_lookup(links, "repo_id") as join_on_repo, repeated_lookup(
        links, "actor_id"
    ) as join_on_actor:
        assignments = _iterate_assignments(
            materialize(repos.withColumn("community", col("repo_id"))),
            join_on_repo,
            join_on_actor,
            num_links,
        )
        best = next(assignments)
        for assignment in assignments:
            gain = assignment.modularity - best.modularity
            if gain > 0:
                best = assignment
            if gain <= max(min_gain, 0):
                break

    nodes = best.actors.select(lit("actor"), "*").union(
        best.repos.select(lit("repo"), "*")
    )
    return nodes.toDF("node_kind", "node_id", "link_count", "community_id")


def _iterate_assignments(
    repos: DataFrame, join_on_repo: Joiner, join_on_actor: Joiner, num_links: int
) -> Iterator[_CommunityAssignment]:
    """Yield the community assignment after each iteration, starting from the communities in ``repos``.

    Older snapshots are discarded, so only the two most recent assignments remain readable.
    """
    volume_fraction = col("volume") / (2 * num_links)
    modularity = F.sum(col("inner_ends") / (2 * num_links) - volume_fraction**2)
    prev_snapshots = []
    for iteration in count():
        actor_snapshot = snapshot(
            _assign_communities("actor", repos, join_on_repo, num_links)
        )
        repo_snapshot = snapshot(
            _assign_communities("repo", actor_snapshot.rows, join_on_actor, num_links)
        )
        actors = actor_snapshot.rows
        repos = repo_snapshot.rows
        merges = snapshot(
            _propose_merges(
                _count_community_links(actors, repos, join_on_actor),
                num_links,
                iteration,
            ),
            modularity=modularity,
        )
        # Round so that floating-point summation order does not affect the result.
        yield _CommunityAssignment(
            actors, repos, round(merges.figures["modularity"] or 0.0, 9)
        )
        for prev_snapshot in prev_snapshots:
            prev_snapshot.discard()
        prev_snapshots = [actor_snapshot, repo_snapshot, merges]
        merged = repos.join(merges.rows, "community")
        repos = merged.select(
            "repo_id", "link_count", coalesce("host", "community").alias("community")
        )


def _assign_communities(
    kind: str, neighbours: DataFrame, join_links: Joiner, num_links: int
) -> DataFrame:
    """Assign each node of ``kind`` to the community that maximizes its observed minus expected link count."""
    link_counts = (
        join_links(neighbours.drop("link_count"))
        .groupBy(f"{kind}_id", col(f"{kind}_links").alias("link_count"), "community")
        .count()
    )
    excess_links = col("count") - col("volume") / num_links * col("link_count")
    candidates = lookup(
        link_counts, _compute_community_volumes(neighbours), ["community"]
    )
    assignments = first_per_key(
        candidates, [f"{kind}_id"], [excess_links.desc(), "community"]
    )
    return assignments.select(f"{kind}_id", "link_count", "community")


def _count_community_links(
    actors: DataFrame, repos: DataFrame, join_on_actor: Joiner
) -> DataFrame:
    """Count link endpoints per (``community``, ``neighbour``) pair, including self-pairs, and attach both volumes."""
    pair_counts = (
        join_on_actor(actors.selectExpr("actor_id", "community AS left"))
        .join(repos.selectExpr("repo_id", "community AS right"), "repo_id")
        .select(
            stack(lit(2), "left", "right", "right", "left").alias(
                "community", "neighbour"
            )
        )
        .groupBy("community", "neighbour")
        .count()
    )
    volumes = _compute_community_volumes(actors.union(repos))
    return lookup(
        lookup(
            pair_counts, volumes.toDF("neighbour", "neighbour_volume"), ["neighbour"]
        ),
        volumes,
        ["community"],
    )


def _propose_merges(
    community_links: DataFrame, num_links: int, iteration: int
) -> DataFrame:
    """Return each community's total degree (``volume``), internal degree and merge target (``host``), if any."""

    # Hash each community to either a merge source or a merge target for this iteration, so merges can't form chains.
    def is_merge_target(column: str) -> Column:
        return xxhash64(column, lit(iteration)) < 0

    merge_cost = col("volume") / (2 * num_links) * col("neighbour_volume") - col(
        "count"
    )
    is_merge_candidate = (
        (merge_cost < 0) & ~is_merge_target("community") & is_merge_target("neighbour")
    )
    return community_links.groupBy("community", "volume").agg(
        F.sum(
            when(col("neighbour") == col("community"), col("count")).otherwise(0)
        ).alias("inner_ends"),
        F.min(when(is_merge_candidate, struct(merge_cost, "neighbour")))[
            "neighbour"
        ].alias("host"),
    )


def _compute_community_volumes(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("community").agg(F.sum("link_count").alias("volume"))
