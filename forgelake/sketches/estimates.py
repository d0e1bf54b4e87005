"""Distinct counts, heavy hitters, quantiles and overlaps from Spark's built-in sketches."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    stack,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from forgelake.functions.times import seconds_between, week_start
from forgelake.operators.sequences import with_previous

# 2^14 registers or entries: a standard error of 0.8 percent, in 16 KB for HyperLogLog and 128 KB for a theta sketch.
SKETCH_BITS = 14

HEAVY_HITTER_SHARE = 0.005
HEAVY_HITTER_TOLERANCE = 0.001
PERCENTILES = (25, 50, 75, 90, 99)
TOP_REPO_COUNT = 20

# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def daily_summaries(timed_events_df: DataFrame) -> DataFrame:
    """Return one bounded-size row per day with the event count and HLL sketches of actors and repositories."""
    return timed_events_df.groupBy("event_date").agg(
        count("*").alias("event_count"),
        hll_sketch_agg("actor_id", SKETCH_BITS).alias("actors"),
        hll_sketch_agg("repo_id", SKETCH_BITS).alias("repos"),
    )


def active_counts(summaries_df: DataFrame) -> DataFrame:
    """Roll up summaries into event counts and estimated distinct actors and repositories by day, week and overall."""
    day = col("event_date")
    periods = stack(
        lit(3), lit("day"), day, lit("week"), week_start(day), lit("all"), lit(None)
    )
    return (
        summaries_df.select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
                for name in ("actors", "repos")
            ),
        )
    )


def heavy_hitters(
    raw_df: DataFrame,
    min_share: float = HEAVY_HITTER_SHARE,
    tolerance: float = HEAVY_HITTER_TOLERANCE,
) -> DataFrame:
    """Find actors and repositories that account for at least ``min_share`` of the raw rows with a non-null key.

    Keys below ``min_share - tolerance`` are never reported, and each count is accurate to ``tolerance / 2`` of the
    total. Each task keeps one fixed-size frequent-items sketch per key type, regardless of cardinality.
    """
    # A sketch with m counters has a maximum error of 3.5 / m of the row count.
    max_items_tracked = ceil(7 / tolerance)
    top_k = ceil(1 / (min_share - tolerance))

    def aggregate_top_k(key_kind: str) -> Column:
        items = expr(
            f"approx_top_k({key_kind}.id, {top_k}, {max_items_tracked}) FILTER (WHERE {key_kind}.id IS NOT NULL)"
        )
        return struct(
            lit(key_kind).alias("key_kind"),
            items.alias("items"),
            count(f"{key_kind}.id").alias("total_rows"),
        )

    return (
        raw_df.agg(
            array(aggregate_top_k("actor"), aggregate_top_k("repo")).alias("kinds")
        )
        .select(inline("kinds"))
        .select(
            "key_kind", inline("items").alias("key_id", "rows_estimate"), "total_rows"
        )
        .filter(col("rows_estimate") >= (min_share - tolerance / 2) * col("total_rows"))
    )


def gap_quantiles(
    timed_events_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate, per event type, percentiles of the time between a repository's consecutive events of that type."""
    partition_cols = ["repo_id", "event_type"]
    events_df = timed_events_df.select(*partition_cols, "event_at", "event_id").dropna(
        subset=partition_cols
    )
    gap = seconds_between("previous.event_at", "event_at")
    return (
        with_previous(events_df, partition_cols, ["event_at", "event_id"], ["event_at"])
        .filter(gap.isNotNull())
        .groupBy("event_type")
        .agg(
            count("*").alias("gap_count"),
            percentile_approx(
                gap, [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
            ).alias("gaps"),
        )
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), "gaps")).alias(
                "percentile", "gap_seconds"
            ),
        )
        .select("event_type", "percentile", "gap_count", "gap_seconds")
    )


def audience_overlap(events_df: DataFrame, top_n: int = TOP_REPO_COUNT) -> DataFrame:
    """Estimate the actor union and intersection sizes for each pair of the ``top_n`` most active repositories."""
    activity_df = events_df.select("actor_id", "repo_id").dropna()
    top_repos_df = (
        activity_df.groupBy("repo_id")
        .count()
        .orderBy(desc("count"), "repo_id")
        .limit(top_n)
    )
    # Both the broadcast table and the collected list are bounded by ``top_n`` entries.
    sketches_df = (
        activity_df.join(broadcast(top_repos_df), "repo_id")
        .groupBy("repo_id")
        .agg(theta_sketch_agg("actor_id", SKETCH_BITS).alias("audience"))
        .agg(collect_list(struct("repo_id", "audience")).alias("all"))
    )

    def has_greater_repo_id(other: Column) -> Column:
        return other["repo_id"] > col("a.repo_id")

    union_size = theta_sketch_estimate(
        theta_union("a.audience", "b.audience", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.audience", "b.audience")
    )
    return (
        sketches_df.select(explode("all").alias("a"), "all")
        .select("a", explode(F.filter("all", has_greater_repo_id)).alias("b"))
        .select(
            col("a.repo_id").alias("repo_a"),
            col("b.repo_id").alias("repo_b"),
            union_size.alias("either_estimate"),
            least(intersection_size, union_size).alias("both_estimate"),
        )
    )
