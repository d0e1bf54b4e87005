"""Repository fork lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from forgelake.operators.ranking import first_per_key
from forgelake.sources.schemas import FORK
from forgelake.sources.scratch import snapshot


def trace_fork_lineage(events: DataFrame) -> DataFrame:
    """Return each fork's parent, root repository and depth in the fork tree.

    Pointer jumping doubles the distance covered in each iteration, so a chain of a million forks takes 21 iterations.
    If an iteration resolves no forks, the remaining ones lead into a cycle and get a null root and depth.
    """
    forks = events.filter(col("event_type") == FORK).dropna(
        subset=["repo_id", "forkee_id"]
    )
    parents = first_per_key(forks, ["forkee_id"], ["event_time", "repo_id"]).select(
        col("forkee_id").alias("repo_id"),
        col("repo_id").alias("parent_id"),
        col("repo_id").alias("ancestor"),
        lit(1).cast("bigint").alias("steps"),
        lit(False).alias("settled"),
    )
    unresolved_count = count_if(~col("settled"))
    state = snapshot(parents, open=unresolved_count)
    while state.figures["open"]:
        prev_state = state
        state = snapshot(_pointer_jump(state.rows), open=unresolved_count)
        prev_state.discard()
        if state.figures == prev_state.figures:
            break
    return state.rows.select(
        "repo_id",
        "parent_id",
        when(col("settled"), col("ancestor")).alias("root_id"),
        when(col("settled"), col("steps")).cast("int").alias("depth"),
    )


def _pointer_jump(forks: DataFrame) -> DataFrame:
    next_hops = forks.select(
        col("repo_id").alias("ancestor"),
        struct("ancestor", "steps", "settled").alias("next"),
    )
    updated_forks = (
        forks.filter(~col("settled"))
        .join(next_hops, "ancestor", "left")
        .select(
            "repo_id",
            "parent_id",
            coalesce("next.ancestor", "ancestor"),
            col("steps") + coalesce("next.steps", lit(0)),
            coalesce("next.settled", lit(True)),
        )
    )
    return forks.filter("settled").union(updated_forks)
