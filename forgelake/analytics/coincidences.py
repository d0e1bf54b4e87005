"""Detect suspicious overlap: repositories that share commits and accounts that star in lockstep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from forgelake.analytics.repositories import first_stars
from forgelake.functions.times import period_number, seconds_between
from forgelake.operators.joins import lookup
from forgelake.operators.pairs import match_members
from forgelake.operators.ranking import top_per_key
from forgelake.sources.schemas import PUSH
from forgelake.sources.scratch import materialize

LOCKSTEP_SECONDS = 600
LOCKSTEP_REPOS = 3


def find_shared_commit_repos(events: DataFrame) -> DataFrame:
    """Find repository pairs that share commits, and the fraction of the smaller repository's commits they share.

    Mirrors share long histories, so commits that appear in exactly the same repositories are joined once, weighted
    by their count. The join cost then scales with the output pairs rather than the length of their shared history.
    """
    pushes = events.filter(col("event_type") == PUSH)
    repo_commits = materialize(
        pushes.select("repo_id", explode("commit_shas").alias("sha"))
        .dropna()
        .distinct()
    )
    # Fingerprint each set of repositories by its size and a 128-bit hash to avoid collecting the set.
    repo_set_hashes = [
        bit_xor(xxhash64("repo_id", lit(seed))).alias(f"hash_{seed}") for seed in (1, 2)
    ]
    representative_commits = materialize(
        repo_commits.groupBy("sha")
        .agg(count("*").alias("holders"), *repo_set_hashes)
        .filter(col("holders") > 1)
        .groupBy("holders", "hash_1", "hash_2")
        .agg(F.min("sha").alias("sha"), count("*").alias("weight"))
    )
    commit_counts = repo_commits.groupBy("repo_id").agg(count("*").alias("commits"))
    weighted_commits = materialize(
        lookup(
            lookup(repo_commits, representative_commits, ["sha"]),
            commit_counts,
            ["repo_id"],
        )
    )
    return (
        match_members(weighted_commits, ["sha"], "repo_id")
        .groupBy(col("a.repo_id").alias("repo_a"), col("b.repo_id").alias("repo_b"))
        .agg(
            F.sum("a.weight").alias("shared_commits"),
            F.max("a.commits").alias("commits_a"),
            F.max("b.commits").alias("commits_b"),
        )
        .withColumn(
            "containment", col("shared_commits") / least("commits_a", "commits_b")
        )
    )


def find_lockstep_stars(
    timed_events: DataFrame,
    within_seconds: int = LOCKSTEP_SECONDS,
    min_repos: int = LOCKSTEP_REPOS,
) -> DataFrame:
    """Find actor pairs that co-starred at least ``min_repos`` repositories within ``within_seconds`` of each other.

    A naive self-join would pair all actors in a burst of stars. However, a qualifying pair must also match outside
    either actor's ``min_repos - 1`` largest bursts (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006). Stars in
    those bursts form the suffix: they are excluded from candidate generation and only checked for candidate pairs.
    """
    stars = materialize(first_stars(timed_events).drop("event_date"))
    stars_with_bursts = _with_burst_sizes(stars, within_seconds)
    burst_sort_key = struct("crowd", "repo_id")
    prefix_bounds = materialize(
        top_per_key(
            stars_with_bursts, ["actor_id"], [desc("crowd"), desc("repo_id")], min_repos
        )
        .groupBy("actor_id")
        .agg(
            collect_list(when(col("rank") < min_repos, col("repo_id"))).alias(
                "held_back"
            ),
            F.max(when(col("rank") == min_repos, burst_sort_key)).alias("ceiling"),
        )
        .filter(col("ceiling").isNotNull())
    )
    prefix_stars = materialize(
        stars_with_bursts.join(prefix_bounds, "actor_id")
        .filter(burst_sort_key <= col("ceiling"))
        .select("actor_id", "repo_id", "starred_at", "held_back")
    )
    candidate_pairs = materialize(_find_co_starring_pairs(prefix_stars, within_seconds))

    def alias_stars(side: str) -> DataFrame:
        return stars.withColumnsRenamed(
            {"actor_id": f"actor_{side}", "starred_at": f"at_{side}"}
        )

    suffix_matches = (
        candidate_pairs.select(
            "actor_a", "actor_b", explode("held_back").alias("repo_id")
        )
        .join(alias_stars("a"), ["actor_a", "repo_id"])
        .join(alias_stars("b"), ["actor_b", "repo_id"])
        .filter(F.abs(seconds_between("at_a", "at_b")) <= within_seconds)
        .select(
            "actor_a",
            "actor_b",
            lit(1),
            least("at_a", "at_b"),
            greatest("at_a", "at_b"),
        )
    )
    return (
        candidate_pairs.drop("held_back")
        .union(suffix_matches)
        .groupBy("actor_a", "actor_b")
        .agg(
            F.sum("repo_count").alias("repo_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .filter(col("repo_count") >= min_repos)
    )


def _with_burst_sizes(stars: DataFrame, within_seconds: int) -> DataFrame:
    """Add the burst size as ``crowd``: the peak stars per time bucket in the star's run of consecutive buckets.

    Co-occurring stars fall in the same run, so both actors get the same burst size.
    """
    bucketed_stars = stars.withColumn(
        "slot", period_number(col("starred_at"), max(within_seconds, 1))
    )
    burst_sizes = (
        bucketed_stars.groupBy("repo_id", "slot")
        .count()
        .withColumn(
            "run",
            col("slot")
            - row_number().over(Window.partitionBy("repo_id").orderBy("slot")),
        )
        .select(
            "repo_id",
            "slot",
            F.max("count").over(Window.partitionBy("repo_id", "run")).alias("crowd"),
        )
    )
    return lookup(bucketed_stars, burst_sizes, ["repo_id", "slot"]).drop("slot")


def _find_co_starring_pairs(stars: DataFrame, within_seconds: int) -> DataFrame:
    """Find actor pairs with any co-occurring stars, along with the union of their ``held_back`` repositories."""
    # Matching stars fall in the same or adjacent time buckets, so replicate each star into the next (``is_guest``).
    bucketed_stars = stars.withColumn(
        "is_guest", explode(lit([False, True]))
    ).withColumn(
        "slot",
        period_number(col("starred_at"), max(within_seconds, 1))
        + col("is_guest").cast("int"),
    )
    time_cols = ("a.starred_at", "b.starred_at")
    return (
        match_members(bucketed_stars, ["repo_id", "slot"], "actor_id")
        .filter(
            ~(col("a.is_guest") & col("b.is_guest"))
            & (F.abs(seconds_between(*time_cols)) <= within_seconds)
        )
        .groupBy(
            col("a.actor_id").alias("actor_a"),
            col("b.actor_id").alias("actor_b"),
            array_union("a.held_back", "b.held_back").alias("held_back"),
        )
        .agg(
            count("*").alias("repo_count"),
            F.min(least(*time_cols)).alias("first_at"),
            F.max(greatest(*time_cols)).alias("last_at"),
        )
    )
