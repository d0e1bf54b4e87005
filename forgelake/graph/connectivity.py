"""Connected components, author identity resolution, k-cores and shortest paths."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    lower,
    nullif,
    stack,
    trim,
    when,
)

from forgelake.graph.chains import find_chain_ends, prune_low_degree_chains
from forgelake.graph.links import explode_endpoints
from forgelake.operators.components import with_component_id
from forgelake.operators.joins import lookup, repeated_lookup
from forgelake.sources.schemas import PUSH
from forgelake.sources.scratch import materialize, read_snapshots, snapshot

CORE_DEGREE = 3

# A chain search costs about as much as this many regular peeling iterations.
_PEELS_PER_CHAIN_SEARCH = 5


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each node with the id and size of its connected component. The id is its smallest repository id."""
    nodes = materialize(
        explode_endpoints(
            with_component_id(links, "repo_id", via="actor_id"), "component"
        ).distinct()
    )
    is_repo = col("node_kind") == "repo"
    component_stats = nodes.groupBy("component").agg(
        F.min(when(is_repo, col("node_id"))).alias("component_id"),
        count_if(~is_repo).alias("actor_count"),
        count_if(is_repo).alias("repo_count"),
    )
    return lookup(nodes, component_stats, ["component"]).drop("component")


def resolve_author_identities(events: DataFrame) -> DataFrame:
    """Group commit author emails into identities by matching transitively on shared names."""

    def normalize_author_field(field: str) -> Column:
        return nullif(trim(lower(f"commit_authors.{field}")), lit("")).alias(field)

    commits = (
        events.filter(col("event_type") == PUSH)
        .select(inline(arrays_zip("commit_shas", "commit_authors")))
        .select(
            col("commit_shas").alias("sha"),
            normalize_author_field("email"),
            normalize_author_field("name"),
        )
        .filter(col("email").isNotNull())
    )
    # A single pass yields one row per (email, name), plus a null-name row holding each email's commit count.
    links = materialize(
        commits.select(
            "email",
            stack(lit(2), "name", lit(None), lit(None), "sha").alias("name", "sha"),
        )
        .groupBy("email", "name")
        .agg(count_distinct("sha").alias("commit_count"))
    )
    emails = with_component_id(links, "email", via="name").filter(col("name").isNull())
    identities = emails.groupBy("component").agg(
        F.min("email").alias("identity"), F.count("*").alias("email_count")
    )
    return lookup(emails, identities, ["component"]).select(
        "email", "identity", "email_count", "commit_count"
    )


def find_k_core(links: DataFrame, min_degree: int = CORE_DEGREE) -> DataFrame:
    """Find the k-core by peeling: the largest subgraph in which every node has at least ``min_degree`` links."""

    def drop_low_degree_nodes(remaining_links: DataFrame, key: str) -> DataFrame:
        retained_nodes = (
            remaining_links.groupBy(key)
            .count()
            .filter(col("count") >= min_degree)
            .select(key)
        )
        return lookup(remaining_links, retained_nodes, [key])

    core, prev_state = links, None
    for iteration in count(1):
        if iteration % _PEELS_PER_CHAIN_SEARCH == 0:
            core = prune_low_degree_chains(core, min_degree)
        state = snapshot(
            drop_low_degree_nodes(drop_low_degree_nodes(core, "actor_id"), "repo_id"),
            links=F.count("*"),
        )
        core = state.rows
        if prev_state:
            prev_state.discard()
            if prev_state.figures == state.figures:
                break
        prev_state = state

    flagged_links = links.withColumn("in_core", lit(False)).unionByName(
        core.withColumn("in_core", lit(True))
    )
    return (
        explode_endpoints(flagged_links, "in_core")
        .groupBy("node_kind", "node_id")
        .agg(
            count_if("in_core").alias("core_links"),
            count_if(~col("in_core")).alias("all_links"),
        )
        .filter(col("core_links") > 0)
    )


def compute_distances_from_hub(links: DataFrame) -> DataFrame:
    """Return each repository's distance in shared-actor hops from the one with the most actors; null if unreachable.

    The search alternates between repositories and actors without building repository pairs, so the cost of an actor
    linked to millions of repositories is linear in its degree. Actors with a single repository cannot extend a path
    and are filtered out first, and an unbranched chain of any length is traversed in one iteration.
    """
    hub = links.groupBy("repo_id").count().orderBy(desc("count"), "repo_id").first()
    origin = lit(hub and hub.repo_id).cast("bigint")
    actors = links.groupBy("actor_id").agg(
        F.count("*").alias("repos"), bit_xor("repo_id").alias("both")
    )
    neighbour = when(col("repos") == 2, col("both").bitwiseXOR(col("repo_id"))).alias(
        "neighbour"
    )
    shared_links = materialize(
        lookup(links, actors.filter("repos > 1"), ["actor_id"]).select(
            *links.columns, neighbour
        )
    )
    interior_nodes = materialize(
        shared_links.groupBy("repo_id")
        .agg(
            F.count("*").alias("actors"),
            F.min("neighbour").alias("low"),
            F.max("neighbour").alias("high"),
        )
        .filter(expr("actors = 2 AND low < high") & (col("repo_id") != origin))
    )
    chains = find_chain_ends(
        shared_links.select("repo_id", "neighbour"), interior_nodes
    )

    start = (
        links.sparkSession.range(1, numPartitions=1)
        .select(origin.alias("repo_id"))
        .dropna()
    )
    branch_links = materialize(
        shared_links.drop("neighbour").join(interior_nodes, "repo_id", "left_anti")
    )
    distances = _search_shortest_paths(start, branch_links, chains)
    chain_distances = chains.join(distances.toDF("end", "distance"), "end").selectExpr(
        "repo_id", "distance + length"
    )
    return (
        distances.union(chain_distances)
        .union(links.select("repo_id", lit(None)))
        .groupBy("repo_id")
        .agg(origin.alias("origin_id"), F.min("distance").alias("distance"))
    )


def _search_shortest_paths(
    start: DataFrame, links: DataFrame, chains: DataFrame
) -> DataFrame:
    """Return candidate (``repo_id``, ``distance``) rows, expanding the nearest unvisited nodes in each iteration.

    A repository may appear more than once; its minimum distance is the shortest path length.
    """
    distance = col("distance")
    snapshots = [
        snapshot(start.withColumn("distance", lit(0)), nearest=F.min(distance))
    ]
    with repeated_lookup(links, "repo_id") as join_on_repo, repeated_lookup(
        links, "actor_id"
    ) as join_on_actor:
        while (min_distance := snapshots[-1].figures["nearest"]) is not None:
            frontier = (
                snapshots[-1].rows.filter(distance == min_distance).select("repo_id")
            )
            actors = join_on_repo(frontier).select("actor_id").distinct()
            candidates = (
                read_snapshots(snapshots)
                .union(join_on_actor(actors).select("repo_id", lit(min_distance + 1)))
                .union(
                    chains.join(frontier, "repo_id").select(
                        "end", col("length") + min_distance
                    )
                )
            )
            unvisited = (
                candidates.groupBy("repo_id")
                .agg(F.min(distance).alias("distance"))
                .filter(distance > min_distance)
            )
            snapshots.append(snapshot(unvisited, nearest=F.min(distance)))
    return read_snapshots(snapshots)
