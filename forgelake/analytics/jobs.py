"""Jobs that analyse actors, repositories and traffic.

Jobs without a ``lake`` parameter need payload fields that the silver layer doesn't store, so they always read raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.analytics import actors, coincidences, repositories, similarity, traffic
from forgelake.functions.times import HOUR
from forgelake.silver.loads import ACTIVITY_COLUMNS, load_events, load_timed_events
from forgelake.sources.lake import Lake


def actor_sessions(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    gap_seconds: int = actors.SESSION_TIMEOUT_SECONDS,
) -> DataFrame:
    """Sessionize each actor's activity, including continuously active bots."""
    return actors.sessionize_events(
        load_timed_events(spark, data_dir, lake), gap_seconds
    )


def actor_streaks(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find each actor's longest streak of consecutive active days."""
    return actors.compute_activity_streaks(
        load_timed_events(spark, data_dir, lake, "actor_id")
    )


def actor_peak_rate(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    stretch_seconds: int = HOUR,
) -> DataFrame:
    """Find each actor's peak event count in a sliding window, to detect automation and abuse."""
    return actors.compute_peak_rate(
        load_timed_events(spark, data_dir, lake, "actor_id"), stretch_seconds
    )


def event_transitions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute transition probabilities and mean gaps between an actor's consecutive event types."""
    return actors.transitions(
        load_timed_events(spark, data_dir, lake, *ACTIVITY_COLUMNS)
    )


def rolling_active_actors(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active actors, and new actors, for each day."""
    return actors.count_rolling_active_actors(
        load_timed_events(spark, data_dir, lake, "actor_id")
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute retention for each weekly cohort of new actors."""
    return actors.compute_cohort_retention(
        load_timed_events(spark, data_dir, lake, "actor_id")
    )


def repo_activity_profile(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build one row per repository with event counts by type, distinct actor count and active period."""
    return repositories.build_activity_profile(
        load_timed_events(spark, data_dir, lake, *ACTIVITY_COLUMNS)
    )


def trending_repos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, size: int = 10
) -> DataFrame:
    """Rank each day's repositories by their lift in new stars over the previous week."""
    return repositories.rank_trending_repos(
        load_timed_events(spark, data_dir, lake, *ACTIVITY_COLUMNS), size
    )


def repo_bus_factor(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the minimum number of actors that account for the majority of each repository's pushes."""
    return repositories.bus_factor(
        load_events(spark, data_dir, lake, *ACTIVITY_COLUMNS)
    )


def contribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per repository, the actors who star it, then fork it, then open a pull request."""
    return repositories.compute_contribution_funnel(load_timed_events(spark, data_dir))


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each repository takes to close its issues and pull requests."""
    return repositories.compute_time_to_close(load_timed_events(spark, data_dir))


def ticket_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first responder and response time for each issue and pull request, including unanswered ones."""
    return repositories.summarize_ticket_responses(load_timed_events(spark, data_dir))


def related_repos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, size: int = 5
) -> DataFrame:
    """For each repository, list the most similar repositories by stargazer overlap."""
    return similarity.find_related_repos(
        load_events(spark, data_dir, lake, *ACTIVITY_COLUMNS), size
    )


def shared_commit_repos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find mirrors and synced forks: pairs of repositories that received the same commits."""
    return coincidences.find_shared_commit_repos(load_events(spark, data_dir, lake))


def lockstep_stars(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    within_seconds: int = coincidences.LOCKSTEP_SECONDS,
    min_repos: int = coincidences.LOCKSTEP_REPOS,
) -> DataFrame:
    """Find account pairs that repeatedly star the same repositories in lockstep, a sign of purchased stars."""
    return coincidences.find_lockstep_stars(
        load_timed_events(spark, data_dir, lake, *ACTIVITY_COLUMNS),
        within_seconds,
        min_repos,
    )


def hour_of_week_activity(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Aggregate activity by hour of week for humans and flagged bots."""
    return traffic.compute_hour_of_week_activity(
        load_timed_events(spark, data_dir, lake)
    )


def hourly_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    z_limit: float = traffic.ANOMALY_Z_SCORE,
) -> DataFrame:
    """Flag hours whose volume is far from that hour's baseline, to detect feed outages and traffic spikes."""
    return traffic.detect_volume_anomalies(
        load_timed_events(spark, data_dir, lake, "event_time"), z_limit=z_limit
    )


def commits_per_push_spread(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the daily distribution of commits per push, which the overall mean doesn't capture."""
    return traffic.compute_push_size_distribution(
        load_timed_events(spark, data_dir, lake)
    )
