"""Optimizations for long chains, where graph search or k-core peeling would otherwise take one iteration per node."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    lit,
    struct,
    when,
)

from forgelake.graph.links import explode_endpoints
from forgelake.operators.components import connected_components
from forgelake.sources.scratch import materialize, snapshot


def find_chain_ends(adjacency: DataFrame, interior_nodes: DataFrame) -> DataFrame:
    """Return the chain ``end`` and path ``length`` in each direction from every interior or endpoint ``repo_id``.

    ``adjacency`` holds (``repo_id``, ``neighbour``) pairs. ``interior_nodes`` holds the repositories inside chains,
    with their two neighbours ``low`` and ``high``. Pointer jumping doubles the length covered in each iteration.
    Cycles have no endpoint and are excluded.
    """
    next_hop = when(col("low") == col("repo_id"), col("high")).otherwise(col("low"))
    inbound_links = adjacency.join(
        interior_nodes.withColumnRenamed("repo_id", "neighbour"), "neighbour"
    )
    outbound_links = interior_nodes.select(
        "repo_id", explode(array("low", "high")).alias("neighbour")
    )
    paths = (
        inbound_links.unionByName(outbound_links, allowMissingColumns=True)
        .groupBy("repo_id", "neighbour")
        .agg(F.max(next_hop).alias("onward"))
        .withColumns({"end": col("neighbour"), "length": lit(1)})
    )
    state = snapshot(paths, open=count("onward"))
    while state.figures["open"]:
        next_segment = struct("onward", "end", "length").alias("rest")
        continuations = state.rows.select("repo_id", "neighbour", next_segment).toDF(
            "end", "onward", "rest"
        )
        paths = state.rows.join(continuations, ["end", "onward"], "left").selectExpr(
            "repo_id",
            "neighbour",
            "rest.onward",
            "coalesce(rest.end, end) AS end",
            "length + coalesce(rest.length, 0) AS length",
        )
        prev_state = state
        state = snapshot(paths, open=count("onward"))
        prev_state.discard()
        if state.figures == prev_state.figures:
            break
    return state.rows.filter("onward IS NULL").select("repo_id", "end", "length")


def prune_low_degree_chains(links: DataFrame, min_degree: int) -> DataFrame:
    """Remove in bulk the links that k-core peeling would remove one node at a time.

    A node with exactly ``min_degree`` links is pruned as soon as any neighbour is. A connected set of nodes of at most
    that degree can therefore be pruned entirely if any of them is below ``min_degree``.
    """

    def build_node_key(kind: Column | str, node_id: str) -> Column:
        return concat_ws(" ", kind, node_id)

    actor_key = build_node_key(lit("actor"), "actor_id")
    repo_key = build_node_key(lit("repo"), "repo_id")
    degrees = (
        explode_endpoints(links)
        .groupBy(build_node_key("node_kind", "node_id").alias("node"))
        .count()
    )
    low_degree_nodes = materialize(degrees.filter(col("count") <= min_degree))

    def join_on_endpoints(nodes: DataFrame, how: str) -> DataFrame:
        return links.join(nodes, actor_key == col("node"), how).join(
            nodes, repo_key == col("node"), how
        )

    components = connected_components(
        join_on_endpoints(low_degree_nodes, "left_semi").select(actor_key, repo_key)
    )
    roots_to_prune = components.join(
        low_degree_nodes.filter(col("count") < min_degree), "node"
    ).select("root")
    return join_on_endpoints(
        materialize(components.join(roots_to_prune.distinct(), "root", "left_semi")),
        "left_anti",
    )
