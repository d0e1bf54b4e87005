"""Streaming counts. Each function aggregates a stream of nested events into a table and returns that table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window
from pyspark.sql.types import StructType

from forgelake.functions.times import DAY, hour_start, period_number
from forgelake.gold.summaries import LEADERBOARD_SIZE, TOTAL_COLUMN, ranking_order
from forgelake.operators.ranking import top
from forgelake.silver.cleaning import flatten, lowercase_names, parse_event_time
from forgelake.sources.locations import Location
from forgelake.sources.schemas import STAR
from forgelake.streaming.live_table import LiveTable
from forgelake.streaming.redelivery import (
    DeduplicatedBatch,
    foreach_deduplicated_batch,
    id_bucket,
)
from forgelake.streaming.runner import StreamRunner

MIN_SPIKE_ACTORS = 5


def hourly_counts(raw: DataFrame, target: Location, runner: StreamRunner) -> DataFrame:
    """Count distinct events per UTC hour and event type."""
    keys = ["hour_start", "event_type"]
    events = parse_event_time(flatten(raw)).withColumn(
        "hour_start", hour_start(col("event_at"))
    )
    events_with_id = events.select(*keys, "event_id").dropna(subset="event_id")
    table = LiveTable(
        target,
        StructType.fromDDL(
            f"hour_start timestamp, event_type string, {TOTAL_COLUMN} bigint"
        ),
        keys,
    )
    foreach_deduplicated_batch(
        events_with_id,
        period_number(col("hour_start"), DAY),
        runner,
        partial(_accumulate_counts, table),
    )
    return table.read()


def leaderboard(
    raw: DataFrame, target: Location, runner: StreamRunner, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the top logins by distinct event count since the stream started.

    A state table in the checkpoint directory holds every login's count. Counts only increase, so only the previous
    leaderboard and the logins updated by the current batch need to be ranked.
    """
    events = (
        lowercase_names(flatten(raw))
        .dropna(subset=["event_id", "event_time"])
        .select("actor_login", "event_id")
    )
    totals_ddl = f"actor_login string, {TOTAL_COLUMN} bigint"
    totals_table = LiveTable(
        runner.checkpoint / "totals", StructType.fromDDL(totals_ddl), ["actor_login"]
    )
    leaderboard_table = LiveTable(
        target, StructType.fromDDL(f"{totals_ddl}, rank int"), ["rank"], full_every=1
    )
    order = ranking_order("actor_login")

    def update_leaderboard(arrivals: DeduplicatedBatch) -> None:
        _accumulate_counts(totals_table, arrivals)
        top_updated = (
            totals_table.written_by(arrivals.batch_id).orderBy(*order).limit(size)
        )
        candidates = top_updated.union(
            leaderboard_table.read(before=arrivals.batch_id).drop("rank")
        )
        top_actors = top(
            candidates.groupBy("actor_login").agg(
                F.max(TOTAL_COLUMN).alias(TOTAL_COLUMN)
            ),
            order,
            size,
        )
        leaderboard_table.store(top_actors, arrivals.batch_id)

    foreach_deduplicated_batch(
        events, id_bucket(col("event_id")), runner, update_leaderboard
    )
    return leaderboard_table.read()


def star_spikes(
    raw: DataFrame,
    target: Location,
    runner: StreamRunner,
    min_actors: int = MIN_SPIKE_ACTORS,
) -> DataFrame:
    """Flag repositories starred by at least ``min_actors`` distinct actors in a 1-hour window (15-minute slide)."""
    keys = ["repo_id", "period_start"]
    stars = (
        parse_event_time(flatten(raw))
        .filter(col("event_type") == STAR)
        .select(
            "repo_id",
            window("event_at", "1 hour", "15 minutes")["start"].alias("period_start"),
            "actor_id",
        )
        .dropna()
    )
    table = LiveTable(
        target,
        StructType.fromDDL(
            "repo_id bigint, period_start timestamp, actor_count bigint"
        ),
        keys,
    )

    def upsert_spikes(arrivals: DeduplicatedBatch) -> None:
        previous_stars = arrivals.earlier().join(
            arrivals.new.select(*keys).distinct(), keys, "left_semi"
        )
        counts = (
            previous_stars.unionByName(arrivals.new)
            .groupBy(*keys)
            .agg(count("*").alias("actor_count"))
        )
        table.upsert(counts.filter(col("actor_count") >= min_actors), arrivals.batch_id)

    foreach_deduplicated_batch(
        stars, period_number(col("period_start"), DAY), runner, upsert_spikes
    )
    return table.read()


def _accumulate_counts(table: LiveTable, arrivals: DeduplicatedBatch) -> None:
    increments = arrivals.new.select(*table.keys, lit(1).alias(TOTAL_COLUMN))
    table.accumulate(
        increments, arrivals.batch_id, F.sum(TOTAL_COLUMN).alias(TOTAL_COLUMN)
    )
