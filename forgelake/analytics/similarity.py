"""Find related repositories by the exact Jaccard similarity of their stargazer sets.

A self-join on stargazer works for typical users, but an account that starred a million repositories would produce
half a trillion pairs. Three steps avoid this without approximation, for any number of such accounts:

1. Repositories with identical stargazer sets are deduplicated and searched once.
2. A few likely candidates give each repository a threshold (``bar``), a lower bound on its top-k similarities.
3. A candidate that meets the threshold must have a similar stargazer count and a known minimum overlap. The
   repository's (overlap - 1) most active stargazers can therefore be excluded from the join and checked only for the
   candidates that survive pruning (prefix filtering: Xiao et al., "Top-k set similarity joins", 2009).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from forgelake.operators.joins import lookup
from forgelake.operators.pairs import TILE_SIDE, match_sides
from forgelake.operators.ranking import top_per_key
from forgelake.operators.sequences import with_range_chunks, with_running_total
from forgelake.sources.schemas import STAR
from forgelake.sources.scratch import materialize

MIN_SHARED_FANS = 2

_PAIR = ["repo_id", "fans", "other_id", "other_fans"]
# Tolerance so that floating-point rounding doesn't exclude a candidate exactly at the threshold.
_SLACK = 1 - 1e-9


def find_related_repos(events: DataFrame, size: int = 5) -> DataFrame:
    """Return each repository's ``size`` most similar repositories, among those sharing at least two stargazers."""
    stars = materialize(
        events.filter(col("event_type") == STAR)
        .select("actor_id", "repo_id")
        .dropna()
        .distinct()
    )
    repos = materialize(_with_canonical_repo(stars))
    ranked_stars = materialize(
        _rank_stargazers_by_rarity(
            stars.join(repos.filter("repo_id = first_twin"), "repo_id", "left_semi")
        )
    )
    stars_with_thresholds = materialize(
        lookup(
            ranked_stars,
            _compute_similarity_thresholds(ranked_stars, size),
            ["repo_id"],
            "left",
        ).fillna({"bar": 0.0})
    )

    # Repositories with identical stargazers have similarity 1, and only the first size + 1 of them can be in a top k.
    self_pairs = repos.filter("repo_id = first_twin").select(
        "repo_id", "fans", "repo_id", "fans", "fans"
    )
    canonical_pairs = (
        _top_k_similar(_find_candidate_pairs(stars_with_thresholds), size)
        .drop("rank")
        .union(self_pairs)
        .withColumnRenamed("repo_id", "first_twin")
    )
    eligible_repos = top_per_key(repos, ["first_twin"], ["repo_id"], size + 1)
    expanded_pairs = lookup(
        canonical_pairs,
        eligible_repos.selectExpr("first_twin AS other_id", "repo_id AS offered_id"),
        ["other_id"],
    )
    candidates = lookup(repos.drop("fans"), expanded_pairs, ["first_twin"]).withColumn(
        "other_id", col("offered_id")
    )
    return _top_k_similar(candidates.filter("repo_id <> other_id"), size).select(
        "repo_id",
        "rank",
        col("other_id").alias("related_repo_id"),
        "shared_fans",
        _jaccard_similarity().alias("similarity"),
    )


def _jaccard_similarity(overlap: Column | None = None) -> Column:
    overlap = col("shared_fans") if overlap is None else overlap
    return overlap / (col("fans") + col("other_fans") - overlap)


def _top_k_similar(pairs: DataFrame, size: int) -> DataFrame:
    eligible_pairs = pairs.filter(col("shared_fans") >= MIN_SHARED_FANS)
    return top_per_key(
        eligible_pairs, ["repo_id"], [_jaccard_similarity().desc(), "other_id"], size
    )


def _with_canonical_repo(stars: DataFrame) -> DataFrame:
    """Map each repository with enough stargazers to the smallest id with the same stargazer set, by 128-bit hash."""
    hashes = [
        bit_xor(xxhash64(lit(seed), "actor_id")).alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    repos = (
        stars.groupBy("repo_id")
        .agg(count("*").alias("fans"), *hashes)
        .filter(col("fans") >= MIN_SHARED_FANS)
    )
    fingerprint_cols = ["fans", "hash_1", "hash_2"]
    canonical_repos = repos.groupBy(*fingerprint_cols).agg(
        F.min("repo_id").alias("first_twin")
    )
    return lookup(repos, canonical_repos, fingerprint_cols).select(
        "repo_id", "fans", "first_twin"
    )


def _rank_stargazers_by_rarity(stars: DataFrame) -> DataFrame:
    """Add each actor's star count (``reach``), per-repository rank by it (``place``) and stargazer count (``fans``)."""
    actor_star_counts = stars.groupBy("actor_id").agg(count("*").alias("reach"))
    order_cols = ["reach", "actor_id"]
    chunked_stars = with_range_chunks(
        lookup(stars, actor_star_counts, ["actor_id"]).withColumn("one", lit(1)),
        ["repo_id", *order_cols],
    )
    ranked_stars = with_running_total(chunked_stars, ["repo_id"], order_cols, "one")
    return ranked_stars.selectExpr(
        "repo_id", "actor_id", "reach", "running_total AS place", "total AS fans"
    )


def _compute_similarity_thresholds(ranked_stars: DataFrame, size: int) -> DataFrame:
    """Compute each repository's k-th best similarity among similarly sized candidates from its rarest stargazers."""
    salt = pmod(xxhash64("repo_id"), ceil(col("reach") / TILE_SIDE))
    neighbour_window = (
        Window.partitionBy("actor_id", salt)
        .orderBy("fans", "repo_id")
        .rowsBetween(-size, size)
    )
    seed_pairs = (
        ranked_stars.withColumn(
            "others", collect_list(struct("repo_id", "fans")).over(neighbour_window)
        )
        .filter(col("place") <= MIN_SHARED_FANS)
        .select("repo_id", "fans", inline("others").alias("other_id", "other_fans"))
        .filter("repo_id <> other_id")
        .distinct()
    )
    kth_pairs = _top_k_similar(
        _count_shared_stargazers(seed_pairs, ranked_stars, ranked_stars), size
    ).filter(col("rank") == size)
    return kth_pairs.select("repo_id", (_jaccard_similarity() * _SLACK).alias("bar"))


def _count_shared_stargazers(
    pairs: DataFrame, probe_stars: DataFrame, all_stars: DataFrame
) -> DataFrame:
    """Count shared stargazers per pair, using ``probe_stars`` for the first repository. Omit pairs with no overlap."""
    probe_rows = lookup(
        pairs.select(*_PAIR), probe_stars.select("repo_id", "actor_id"), ["repo_id"]
    )
    other_stars = all_stars.selectExpr("repo_id AS other_id", "actor_id")
    shared_stars = probe_rows.join(other_stars, ["other_id", "actor_id"], "left_semi")
    return shared_stars.groupBy(*_PAIR).agg(count("*").alias("shared_fans"))


def _find_candidate_pairs(stars: DataFrame) -> DataFrame:
    """Find pairs that may meet the first repository's similarity threshold, with their full ``shared_fans`` count."""
    threshold = col("bar")
    star_count = col("fans")
    other_star_count = col("other_fans")
    suffix_length = greatest(ceil(threshold * star_count), lit(MIN_SHARED_FANS)) - 1
    in_prefix = col("place") <= star_count - suffix_length
    other_stars = stars.selectExpr(
        "actor_id", "reach", "repo_id AS other_id", "fans AS other_fans"
    )
    prefix_overlaps = materialize(
        match_sides(stars.filter(in_prefix), other_stars, "actor_id", "reach")
        .filter(
            (col("repo_id") != col("other_id"))
            & (_jaccard_similarity(least(star_count, other_star_count)) >= threshold)
        )
        .groupBy(*_PAIR, "bar")
        .agg(count("*").alias("shared_fans"))
        .filter(
            _jaccard_similarity(
                least(col("shared_fans") + suffix_length, other_star_count)
            )
            >= threshold
        )
        .drop("bar")
    )
    all_overlaps = prefix_overlaps.union(
        _count_shared_stargazers(prefix_overlaps, stars.filter(~in_prefix), stars)
    )
    return all_overlaps.groupBy(*_PAIR).agg(F.sum("shared_fans").alias("shared_fans"))
