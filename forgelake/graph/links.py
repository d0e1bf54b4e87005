"""Edge list of the bipartite graph that links each actor to the repositories it acted on.

Actor ids and repository ids can overlap, so a node is identified by the composite key (kind, id).
The algorithms in this package materialize each iteration to truncate query plans and survive executor loss.
Those that join the same links repeatedly partition them once, spreading a hub's links over all tasks to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack

from forgelake.sources.scratch import materialize


def build_links(events: DataFrame, event_type: str | None = None) -> DataFrame:
    """Materialize the distinct non-null (``actor_id``, ``repo_id``) pairs, optionally filtered by event type."""
    if event_type:
        events = events.filter(col("event_type") == event_type)
    return materialize(events.select("actor_id", "repo_id").dropna().distinct())


def explode_endpoints(links: DataFrame, *columns: str) -> DataFrame:
    """Explode each link into one row per endpoint, with ``node_kind``, ``node_id`` and the given columns."""
    endpoints = stack(lit(2), lit("actor"), "actor_id", lit("repo"), "repo_id")
    return links.select(endpoints.alias("node_kind", "node_id"), *columns)
