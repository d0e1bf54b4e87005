"""PageRank of repositories in the actor-repository graph."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forgelake.operators.joins import Joiner, repeated_lookup
from forgelake.sources.scratch import snapshot

DAMPING = 0.85
TOLERANCE = 0.01


def compute_repo_pagerank(
    links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each repository's actor count and PageRank score. Scores average 1 over all actors and repositories.

    Each iteration propagates scores from repositories to actors and back, solving ``x = base + M x``. Because ``M`` is
    non-negative, every score's relative error is at most ``tolerance`` once no score changes by more than ``tolerance``
    times its ``base``. Chebyshev acceleration cuts the number of iterations to about a third.
    """
    repo_degrees = links.groupBy("repo_id").agg(count("*").alias("actor_count"))
    initial_score = (1 - damping) * (1 + col("actor_count"))
    state = snapshot(
        repo_degrees.withColumns(
            {"guess": initial_score, "earlier_guess": initial_score}
        )
    )

    residual = col("score") - col("guess")
    relaxation = 2 / (2 - damping**2)
    with repeated_lookup(links, "repo_id") as join_on_repo, repeated_lookup(
        links, "actor_id"
    ) as join_on_actor:
        for weight in _chebyshev_weights(damping):
            extrapolated = weight * (col("guess") + relaxation * residual) + (
                1 - weight
            ) * col("earlier_guess")
            updated_scores = (
                _propagate_scores(state.rows, join_on_repo, join_on_actor, damping)
                .join(state.rows.select("repo_id", "guess", "earlier_guess"), "repo_id")
                .withColumn("error", F.abs(residual) / col("base"))
                .withColumns({"guess": extrapolated, "earlier_guess": col("guess")})
            )
            prev_state, state = state, snapshot(updated_scores, error=F.max("error"))
            prev_state.discard()
            if (state.figures["error"] or 0) <= tolerance:
                break
    return state.rows.select("repo_id", "actor_count", "score")


def _propagate_scores(
    repos: DataFrame, join_on_repo: Joiner, join_on_actor: Joiner, damping: float
) -> DataFrame:
    """Compute the next ``score`` from the current estimates, and ``base``, the score if all estimates were zero."""
    reset_prob = 1 - damping
    actor_contributions = (
        join_on_repo(
            repos.select("repo_id", (col("guess") / col("actor_count")).alias("share"))
        )
        .groupBy("actor_id")
        .agg(
            ((reset_prob + damping * F.sum("share")) / count("*")).alias("share"),
            (reset_prob / count("*")).alias("base_share"),
        )
    )
    return (
        join_on_actor(actor_contributions)
        .groupBy("repo_id")
        .agg(
            count("*").alias("actor_count"),
            (reset_prob + damping * F.sum("share")).alias("score"),
            (reset_prob + damping * F.sum("base_share")).alias("base"),
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the Golub and Varga (1961) weights for an iteration matrix with eigenvalues in ``[0, damping**2]``."""
    spectral_radius = damping**2 / (2 - damping**2)
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
