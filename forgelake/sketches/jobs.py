"""Jobs that compute approximate metrics from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.silver.loads import ACTIVITY_COLUMNS, load_events, load_timed_events
from forgelake.sketches import estimates
from forgelake.sources.inputs import read_input
from forgelake.sources.lake import Lake
from forgelake.sources.tables import Table


def approx_active_actors(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct actors and repositories per day, week and overall."""
    table = Table((lake or Lake.fresh(spark)).gold / "daily_sketches")
    events_df = load_timed_events(spark, data_dir, lake, "actor_id", "repo_id")
    return estimates.active_counts(table.write(estimates.daily_summaries(events_df)))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent actors and repositories in the raw events without tracking a count for every ID."""
    return estimates.heavy_hitters(read_input(spark, data_dir, "raw_events"))


def approx_gap_quantiles(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate, per event type, the distribution of time since a repository's previous event of that type."""
    return estimates.gap_quantiles(
        load_timed_events(spark, data_dir, lake, *ACTIVITY_COLUMNS)
    )


def approx_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    top_n: int = estimates.TOP_REPO_COUNT,
) -> DataFrame:
    """Estimate how many actors each pair of the most active repositories has in common."""
    return estimates.audience_overlap(
        load_events(spark, data_dir, lake, "actor_id", "repo_id"), top_n
    )
