"""Jobs that stream all available input into a live table and then stop.

Reruns on the same lake are idempotent: a job resumes from its checkpoint, and already processed rows have no effect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelake.silver.cleaning import overview
from forgelake.sources.event_files import stream_lines
from forgelake.sources.inputs import prepare_bronze_folder, input_location
from forgelake.sources.lake import Lake
from forgelake.sources.locations import Location
from forgelake.streaming import counters, entities, feeds, patterns
from forgelake.streaming.lateness import LateEventRouter
from forgelake.streaming.runner import StreamRunner

LiveTableUpdater = Callable[[DataFrame, Location, StreamRunner], DataFrame]


def stream_silver_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Parse, clean and deduplicate events into a silver table as bronze files arrive."""
    lake = lake or Lake.fresh(spark)
    bronze_dir = prepare_bronze_folder(spark, data_dir, lake)
    lines = stream_lines(
        bronze_dir,
        feeds.files_per_batch(feeds.count_files(bronze_dir), feeds.DEFAULT_BATCH_COUNT),
    )
    target = lake.silver / "live_events"
    return overview(entities.silver_events(lines, target, _create_runner(lake, target)))


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain live event counts per hour and type, unaffected by redelivery."""
    lake = lake or Lake.fresh(spark)
    fields = ("id", "type")
    return _replay_into(
        counters.hourly_counts, fields, data_dir, lake, lake.gold / "live_hourly_counts"
    )


def stream_top_actors(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain a live leaderboard of the ten most active logins."""
    lake = lake or Lake.fresh(spark)
    fields = ("id", "actor.login")
    return _replay_into(
        counters.leaderboard, fields, data_dir, lake, lake.gold / "live_top_actors"
    )


def stream_star_spikes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Raise an alert when many distinct actors star a repository within an hour."""
    lake = lake or Lake.fresh(spark)
    fields = ("type", "actor.id", "repo.id")
    return _replay_into(
        counters.star_spikes, fields, data_dir, lake, lake.gold / "live_star_spikes"
    )


def stream_dim_repo(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Continuously upsert the repository dimension, keeping the latest name regardless of arrival order."""
    lake = lake or Lake.fresh(spark)
    fields = ("repo.id", "repo.name")
    return _replay_into(
        entities.repo_dimension, fields, data_dir, lake, lake.silver / "live_dim_repo"
    )


def stream_ticket_state(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Track whether each issue and pull request is open, handling out-of-order events."""
    lake = lake or Lake.fresh(spark)
    fields = ("type", "repo.id", "payload.action", "payload.number")
    return _replay_into(
        entities.ticket_states,
        fields,
        data_dir,
        lake,
        lake.silver / "live_ticket_state",
    )


def stream_push_bursts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Sessionize each repository's pushes into bursts as they arrive, the way a build system would batch them."""
    lake = lake or Lake.fresh(spark)
    fields = ("id", "type", "repo.id")
    return _replay_into(
        patterns.push_bursts, fields, data_dir, lake, lake.gold / "live_push_bursts"
    )


def stream_fork_to_pull_request(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Match forks with the pull requests that follow them within a day."""
    lake = lake or Lake.fresh(spark)
    fields = ("type", "actor.id", "repo.id", "payload.action")
    target = lake.gold / "live_fork_to_pull_request"
    return _replay_into(
        patterns.forks_with_pull_requests, fields, data_dir, lake, target
    )


def stream_late_routing(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    batches: int = feeds.DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Route late-arriving events to a separate table and return them."""
    lake = lake or Lake.fresh(spark)
    target = lake.silver / "routed_events"
    router = LateEventRouter(target, _stream_state_location(lake, target) / "hours")
    source = input_location(spark, data_dir, "raw_events")
    for stream in feeds.replay_by_file_hour(
        source, _stream_state_location(lake, target) / "inbox", batches
    ):
        router.run(stream, _create_runner(lake, target))
    late_events = router.late_rows()
    return late_events.select(
        "source_file",
        "line_no",
        "event_id",
        col("event_at").alias("event_time"),
        "cutoff",
    )


def _replay_into(
    updater: LiveTableUpdater,
    fields: Sequence[str],
    data_dir: str,
    lake: Lake,
    target: Location,
) -> DataFrame:
    """Replay the raw events into a live table that requires ``created_at`` and the given fields."""
    source = input_location(target.spark, data_dir, "raw_events")
    stream = feeds.replay(
        source, _stream_state_location(lake, target) / "inbox", ["created_at", *fields]
    )
    return updater(stream, target, _create_runner(lake, target))


def _create_runner(lake: Lake, target: Location) -> StreamRunner:
    return StreamRunner(_stream_state_location(lake, target) / "checkpoint")


def _stream_state_location(lake: Lake, target: Location) -> Location:
    return lake.ops / "streams" / target.name
