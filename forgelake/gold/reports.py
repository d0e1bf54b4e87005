"""Multi-metric gold tables for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    struct,
    when,
)

from forgelake.functions.text import is_bot, owner_of
from forgelake.gold.summaries import LEADERBOARD_SIZE, with_fecha
from forgelake.operators.joins import lookup
from forgelake.operators.ranking import top_per_key
from forgelake.session import task_count
from forgelake.sources.scratch import materialize


def activity_cube(events: DataFrame) -> DataFrame:
    """Build a cube of event, commit and exact distinct actor and repository counts by day, type and visibility.

    ``rolled_up`` is the grouping ID, a bitmask of the aggregated dimensions: day (4), type (2) and visibility (1).
    """
    dimensions = ["fecha", "event_type", "is_public"]
    is_actor = col("kind") == "actor_id"
    # A cube with two distinct counts would expand every event 24 times. Instead, pre-aggregate by member (actor or
    # repository) at the finest grain, with measures on the actor rows only. A member has at most one row per cell, so
    # its rows fit in one partition, where their eight copies are aggregated without another shuffle.
    members = (
        with_fecha(events)
        .unpivot(
            [*dimensions, "num_commits"], ["actor_id", "repo_id"], "kind", "member"
        )
        .groupBy(*dimensions, "kind", "member")
        .agg(
            count_if(is_actor).alias("events"),
            F.sum(when(is_actor, col("num_commits"))).alias("commits"),
        )
        .repartition(task_count(events.sparkSession), "kind", "member")
    )
    grouping_columns = [
        when(col("rolled_up").bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in zip(dimensions, (4, 2, 1))
    ]
    return (
        members.withColumn("rolled_up", explode(lit(list(range(8)))))
        .groupBy("rolled_up", *grouping_columns, "kind", "member")
        .agg(F.sum("events").alias("events"), F.sum("commits").alias("commits"))
        .groupBy("rolled_up", *dimensions)
        .agg(
            F.sum("events").alias("event_count"),
            count(when(is_actor, col("member"))).alias("actor_count"),
            count(when(~is_actor, col("member"))).alias("repo_count"),
            coalesce(F.sum("commits"), lit(0)).alias("commit_count"),
        )
    )


def build_owner_daily_report(
    facts: DataFrame, actors: DataFrame, repos: DataFrame
) -> DataFrame:
    """Aggregate daily activity per repository owner, using the latest repository names and actor logins."""
    owners = repos.select("repo_id", owner_of(col("repo_name")).alias("owner"))
    bots = actors.filter(is_bot(col("actor_login"))).select(
        "actor_id", lit(True).alias("is_bot")
    )
    # Materialized dimensions have a known size, so small ones are broadcast and the facts aren't shuffled.
    facts_with_owner = lookup(
        with_fecha(facts), materialize(owners), ["repo_id"], "left"
    )
    enriched = lookup(facts_with_owner, materialize(bots), ["actor_id"], "left")
    return enriched.groupBy("owner", "fecha").agg(
        count("*").alias("event_count"),
        count_distinct("repo_id").alias("repo_count"),
        count_distinct("actor_id").alias("actor_count"),
        count_if("is_bot").alias("bot_events"),
    )


def top_repos_per_day(
    timed_events: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each day's top repository names by event count, with their daily share and previous-day rank.

    To avoid ranking a full day, the previous rank is computed by counting the names that sorted at or before each one.
    """
    counts = materialize(
        timed_events.filter(col("repo_name").isNotNull())
        .groupBy("event_date", "repo_name")
        .agg(count("*").alias("event_count"))
    )
    top_repos = top_per_key(
        counts, ["event_date"], [desc("event_count"), "repo_name"], top_n
    )
    day_totals = counts.groupBy("event_date").agg(
        F.sum("event_count").alias("day_total")
    )

    sort_key = struct((-col("event_count")).alias("deficit"), "repo_name")
    prev_day = counts.select(
        date_add("event_date", 1).alias("event_date"),
        "repo_name",
        sort_key.alias("standing"),
    )
    top_repos_prev_day = lookup(
        prev_day,
        top_repos.select("event_date", "repo_name"),
        ["event_date", "repo_name"],
    )
    previous_ranks = (
        lookup(
            prev_day.select("event_date", col("standing").alias("rival")),
            top_repos_prev_day,
            ["event_date"],
        )
        .filter(col("rival") <= col("standing"))
        .groupBy("event_date", "repo_name")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return (
        top_repos.join(day_totals, "event_date")
        .join(previous_ranks, ["event_date", "repo_name"], "left")
        .withColumn("day_share", col("event_count") / col("day_total"))
        .select(
            "event_date",
            "rank",
            "repo_name",
            "event_count",
            "day_share",
            "previous_rank",
        )
    )
