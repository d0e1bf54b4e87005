"""Jobs that build and maintain the gold layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.gold import reports, summaries
from forgelake.gold.daily_counts import DailyCounts
from forgelake.silver import star_schema
from forgelake.silver.loads import (
    load_pre_merge_events,
    load_events,
    load_incoming_events,
    load_timed_events,
)
from forgelake.sources.lake import Lake
from forgelake.sources.scratch import materialize
from forgelake.sources.tables import Table


def events_per_day(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count clean events per calendar day, earliest first."""
    counts = summaries.events_per_day(load_events(spark, data_dir, lake, "event_time"))
    return _publish(counts, lake, "events_per_day").orderBy("fecha")


def events_per_type(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count distinct events per event type, most frequent first."""
    counts = summaries.events_per_type(load_events(spark, data_dir, lake, "event_type"))
    return _publish(counts, lake, "events_per_type").orderBy(
        *summaries.ranking_order("event_type")
    )


def top_actors(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    size: int = summaries.LEADERBOARD_SIZE,
) -> DataFrame:
    """Rank the logins with the most events."""
    return _publish(
        summaries.top_actors(load_events(spark, data_dir, lake), size),
        lake,
        "top_actors",
    )


def top_repos(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    size: int = summaries.LEADERBOARD_SIZE,
) -> DataFrame:
    """Rank the repository names with the most events."""
    return _publish(
        summaries.top_repos(load_events(spark, data_dir, lake), size), lake, "top_repos"
    )


def avg_commits_per_push(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the average number of commits per push."""
    return _publish(
        summaries.avg_commits_per_push(load_events(spark, data_dir, lake)),
        lake,
        "avg_commits_per_push",
    )


def events_by_visibility(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count clean events by visibility: public, private or unknown."""
    return _publish(
        summaries.events_by_visibility(load_events(spark, data_dir, lake)),
        lake,
        "events_by_visibility",
    )


def activity_cube(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count events, actors, repositories and commits for every combination of day, type and visibility."""
    return _publish(
        reports.activity_cube(load_events(spark, data_dir, lake)), lake, "activity_cube"
    )


def top_repos_per_day(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    size: int = summaries.LEADERBOARD_SIZE,
) -> DataFrame:
    """Rank each day's most active repositories and include their previous-day rank."""
    return reports.top_repos_per_day(load_timed_events(spark, data_dir, lake), size)


def owner_daily_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report daily activity per repository owner, using the latest repository names and actor logins."""
    events = materialize(
        load_events(
            spark, data_dir, lake, "actor_id", "actor_login", "repo_id", "repo_name"
        )
    )
    actors = star_schema.get_latest_attributes(events, "actor_id", "actor_login")
    return reports.build_owner_daily_report(
        events, actors, star_schema.dim_repo(events)
    )


def gold_daily_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply the incoming load to the stored daily counts per type, and show the counts before and after."""
    lake = lake or Lake.fresh(spark)
    counts = DailyCounts(lake)
    if not counts.exists():
        counts.rebuild(load_pre_merge_events(spark, data_dir, lake, "event_type"))
    previous_counts = materialize(
        counts.read().withColumnRenamed(summaries.TOTAL_COLUMN, "total_before")
    )
    counts.apply_load(load_incoming_events(spark, data_dir, "event_type"))
    combined = previous_counts.unionByName(
        counts.read(), allowMissingColumns=True
    ).fillna(0)
    totals = combined.groupBy("fecha", "event_type").sum(
        "total_before", summaries.TOTAL_COLUMN
    )
    return totals.toDF("fecha", "event_type", "total_before", summaries.TOTAL_COLUMN)


def _publish(df: DataFrame, lake: Lake | None, table_name: str) -> DataFrame:
    return Table((lake or Lake.fresh(df.sparkSession)).gold / table_name).write(df)
