"""Recommend repositories that an actor has not yet interacted with.

This is a mixture model. With probability ``loyalty``, an actor's next repository belongs to an owner it has already
interacted with, weighted by its activity with that owner. Otherwise it is drawn from all repositories. In both cases,
repositories are weighted by their distinct actor count (``fans``). Loyalty and popularity are estimated from the
history of all actors.

Each repository therefore belongs to two candidate groups (``shelf``): its owner's group and the global group, both
ranked by popularity. Scoring only the top of each actor's groups gives the exact top k without a full cross join.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from forgelake.functions.text import owner_of
from forgelake.operators.joins import lookup
from forgelake.operators.ranking import top_per_key
from forgelake.operators.sequences import with_range_chunks, with_running_total
from forgelake.session import task_count
from forgelake.sources.scratch import materialize, snapshot

TOP_K = 10
PLACES_PER_BLOCK = 1_000

# Owner names never contain a slash, so this sentinel cannot collide with an owner's group.
_GLOBAL_GROUP = "/"
_PAIR_KEYS = ["actor_id", "repo_id"]


class Recommender:
    """Repository recommender, fitted on the cleaned events in ``history`` at construction."""

    def __init__(self, history: DataFrame, size: int = TOP_K):
        self.size = size
        interactions = snapshot(_aggregate_interactions(history), count=count("*"))
        self._links = interactions.rows
        self._link_count = max(interactions.figures["count"], 1)
        self._repos = materialize(_aggregate_repo_popularity(self._links))

        # Loyalty is the fraction of repositories, excluding each actor's first, whose owner was not new to the actor.
        later_repos = col("touched") - 1
        loyalty = F.sum(when(~_is_global_group(), later_repos)) / (
            F.sum(when(_is_global_group(), later_repos)) + 1
        )
        group_activity = snapshot(self._visits(), loyalty=loyalty)
        self.loyalty: float = group_activity.figures["loyalty"] or 0.0
        self._candidates = materialize(self._score(group_activity.rows))

    def recommend(self) -> DataFrame:
        """Return each actor's most probable next repositories as ``actor_id``, ``rank`` and ``repo_id``."""
        return self._best_by("probability")

    def most_popular(self) -> DataFrame:
        """Return baseline recommendations ranked by popularity only."""
        return self._best_by("fans")

    def evaluate(
        self, recommendations: DataFrame, holdout_events: DataFrame
    ) -> dict[str, Any]:
        """Return hit counts and hit rates for the recommendations and the popularity baseline.

        Only known actors who first interacted with a known repository during the holdout period are evaluated.
        """
        new_interactions = (
            holdout_events.select(*_PAIR_KEYS)
            .distinct()
            .join(self._links, _PAIR_KEYS, "left_anti")
            .join(self._repos, "repo_id", "left_semi")
            .transform(lookup, self._links.select("actor_id").distinct(), ["actor_id"])
        )
        rankings = {"hit": recommendations, "popularity_hit": self.most_popular()}
        for name, ranking in rankings.items():
            new_interactions = new_interactions.join(
                ranking.withColumnRenamed("rank", name), _PAIR_KEYS, "left"
            )
        best_ranks = new_interactions.groupBy("actor_id").agg(
            *(F.min(name).alias(name) for name in rankings)
        )
        metrics = best_ranks.agg(
            count("*").alias("tested_actors"),
            *(count(name).alias(f"{name}s") for name in rankings),
            *(
                try_divide(count(name), count("*")).alias(f"{name}_rate")
                for name in rankings
            ),
        )
        return metrics.first().asDict()

    def _best_by(self, score_col: str) -> DataFrame:
        top_candidates = top_per_key(
            self._candidates, ["actor_id"], [desc(score_col), "repo_id"], self.size
        )
        return top_candidates.select("actor_id", "rank", "repo_id")

    def _visits(self) -> DataFrame:
        """Count distinct repositories (``touched``) and ``events`` per actor and candidate group."""
        return (
            self._links.join(self._repos, "repo_id")
            .select("actor_id", explode("shelves").alias("shelf"), "events")
            .groupBy("actor_id", "shelf")
            .agg(count("*").alias("touched"), F.sum("events").alias("events"))
        )

    def _score(self, group_activity: DataFrame) -> DataFrame:
        """Return the top unseen repositories in each actor's candidate groups, with their ``probability``."""
        group_repos = self._repos.select(
            explode("shelves").alias("shelf"), "repo_id", "fans"
        )
        group_stats = group_repos.groupBy("shelf").agg(
            count("*").alias("length"), F.sum("fans").alias("shelf_fans")
        )
        actor_totals = group_activity.filter(_is_global_group()).select(
            "actor_id", col("events").alias("all_events")
        )

        owner_weight = (
            self.loyalty * col("events") / col("all_events") / col("shelf_fans")
        )
        popularity_weight = (
            when(_is_global_group(), 0.0).otherwise(owner_weight)
            + (1 - self.loyalty) / self._link_count
        )
        # Over-fetch so that enough candidates remain after removing the repositories the actor has already seen.
        max_rank = least(col("touched") + self.size, "length")
        # Actors with many repositories need as many candidates, so spread the ranks over tasks in blocks to avoid skew.
        blocks = (
            lookup(group_activity, group_stats, ["shelf"])
            .filter(col("touched") < col("length"))
            .join(actor_totals, "actor_id")
            .select(
                "actor_id",
                "shelf",
                popularity_weight.alias("weight"),
                max_rank.alias("depth"),
            )
            .withColumn(
                "first", explode(sequence(lit(1), "depth", lit(PLACES_PER_BLOCK)))
            )
            .repartition(
                task_count(group_activity.sparkSession), "actor_id", "shelf", "first"
            )
        )
        ranks = sequence("first", least(col("first") + PLACES_PER_BLOCK - 1, "depth"))
        candidate_ranks = blocks.withColumn("place", explode(ranks))
        ranked_repos = materialize(_with_popularity_rank(group_repos))
        # The global group's first block holds hot keys that every actor joins on. Its size is fixed, so broadcast it.
        is_hot_key = _is_global_group() & (col("place") <= PLACES_PER_BLOCK)
        join_keys = ["shelf", "place"]
        return (
            candidate_ranks.join(broadcast(ranked_repos.filter(is_hot_key)), join_keys)
            .union(candidate_ranks.filter(~is_hot_key).join(ranked_repos, join_keys))
            .groupBy(*_PAIR_KEYS)
            .agg(
                F.max(col("weight") * col("fans")).alias("probability"),
                F.max("fans").alias("fans"),
            )
            .join(self._links, _PAIR_KEYS, "left_anti")
        )


def _is_global_group() -> Column:
    return col("shelf") == _GLOBAL_GROUP


def _aggregate_interactions(history: DataFrame) -> DataFrame:
    """Count ``events`` per actor and repository, and keep the ``latest`` owner recorded in those events."""
    owner = owner_of(col("repo_name"))
    timestamped_owner = when(
        owner.isNotNull(), struct("event_at", owner.alias("owner"))
    )
    per_pair = history.dropna(subset=_PAIR_KEYS).groupBy(*_PAIR_KEYS)
    return per_pair.agg(
        count("*").alias("events"), F.max(timestamped_owner).alias("latest")
    )


def _aggregate_repo_popularity(interactions: DataFrame) -> DataFrame:
    groups = array_compact(array(lit(_GLOBAL_GROUP), F.max("latest")["owner"]))
    return interactions.groupBy("repo_id").agg(
        count("*").alias("fans"), groups.alias("shelves")
    )


def _with_popularity_rank(group_repos: DataFrame) -> DataFrame:
    """Rank each group's repositories by popularity, in range chunks because the global group contains all of them."""
    order_by = ["obscurity", "repo_id"]
    chunked = with_range_chunks(
        group_repos.withColumns({"obscurity": -col("fans"), "one": lit(1)}),
        ["shelf", *order_by],
    )
    ranked = with_running_total(chunked, ["shelf"], order_by, "one")
    return ranked.select(
        "shelf", col("running_total").alias("place"), "repo_id", "fans"
    )
