"""Multi-event pattern detection. Each function streams nested events into a table and returns that table."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    date_from_unix_date,
    explode,
    lit,
    nullif,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import StructType

from forgelake.functions.times import DAY, period_number, seconds_between
from forgelake.operators.intervals import assign_session_numbers, time_bucket
from forgelake.silver.cleaning import flatten, flatten_with_details, parse_event_time
from forgelake.sources.locations import Location
from forgelake.sources.schemas import FORK, PULL_REQUEST, PUSH
from forgelake.streaming.live_table import TOMBSTONE_COLUMN, LiveTable
from forgelake.streaming.redelivery import (
    DeduplicatedBatch,
    BatchLog,
    foreach_deduplicated_batch,
)
from forgelake.streaming.runner import StreamRunner

BURST_GAP_SECONDS = 600

_BURST_SCHEMA = (
    "repo_id bigint, started_at timestamp, ended_at timestamp, push_count bigint"
)
_MATCH_SCHEMA = """
    actor_id bigint, repo_id bigint, forked_at timestamp, opened_at timestamp, delay_seconds bigint, opened_on date
"""


def push_bursts(
    raw: DataFrame,
    target: Location,
    runner: StreamRunner,
    gap_seconds: int = BURST_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each repository's pushes into bursts, with at most ``gap_seconds`` between consecutive pushes.

    A late push can extend an existing burst or merge two. Spark's session windows can only emit that by rewriting
    all sessions, so each batch is instead merged with only the stored bursts for its repositories and time range.
    """
    events = parse_event_time(flatten(raw))
    pushes = (
        events.filter(col("event_type") == PUSH)
        .select("event_id", "repo_id", "event_at")
        .dropna()
    )
    table = LiveTable(
        target, StructType.fromDDL(_BURST_SCHEMA), ["repo_id", "started_at"]
    )

    def merge_batch(batch: DeduplicatedBatch) -> None:
        range_start = timestamp_seconds(
            lit(min(batch.shelves, default=0) * DAY - gap_seconds)
        )
        range_end = timestamp_seconds(
            lit((max(batch.shelves, default=0) + 1) * DAY + gap_seconds)
        )
        overlaps_range = (col("ended_at") >= range_start) & (
            col("started_at") <= range_end
        )
        overlapping_bursts = table.read(before=batch.batch_id, where=overlaps_range)
        existing_bursts = overlapping_bursts.join(
            batch.new.select("repo_id").distinct(), "repo_id", "left_semi"
        )
        table.upsert(
            _burst_changes(batch.new, existing_bursts, gap_seconds), batch.batch_id
        )

    foreach_deduplicated_batch(
        pushes, period_number(col("event_at"), DAY), runner, merge_batch
    )
    return table.read()


def _burst_changes(
    new_pushes: DataFrame, existing_bursts: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the new and updated bursts, plus a tombstone for each existing burst merged into an earlier one."""
    single_push_bursts = new_pushes.select(
        "repo_id", "event_at", "event_at", lit(1), lit(None), lit(True)
    )
    bucketed_bursts = (
        existing_bursts.withColumns(
            {"stored_start": col("started_at"), "is_new": lit(False)}
        )
        .union(single_push_bursts)
        .groupBy("repo_id", time_bucket(col("started_at"), gap_seconds))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("push_count").alias("push_count"),
            # Existing bursts are more than one time bucket apart, so at most one starts in each bucket.
            F.max("stored_start").alias("stored_start"),
            bool_or("is_new").alias("is_new"),
        )
    )
    burst_window = Window.partitionBy("repo_id", "session_no")
    merged_bursts = assign_session_numbers(
        bucketed_bursts, "repo_id", gap_seconds
    ).withColumns(
        {
            "burst_start": F.min("started_at").over(burst_window),
            "ended_at": F.max("ended_at").over(burst_window),
            "push_count": F.sum("push_count").over(burst_window),
            "is_new": bool_or("is_new").over(burst_window),
        }
    )
    start = col("burst_start")
    new_start = when(col("started_at") == start, start)
    superseded_start = nullif("stored_start", start)
    changed_starts = array_compact(array(new_start, superseded_start))
    return (
        merged_bursts.filter("is_new")
        .select(
            "repo_id",
            explode(changed_starts).alias("started_at"),
            "ended_at",
            "push_count",
            start,
        )
        .withColumn(TOMBSTONE_COLUMN, col("started_at") != start)
        .drop("burst_start")
    )


def forks_with_pull_requests(
    raw: DataFrame, target: Location, runner: StreamRunner, within_seconds: int = DAY
) -> DataFrame:
    """Join each fork to the pull requests its actor opened on that repository up to ``within_seconds`` later."""
    events = parse_event_time(flatten_with_details(raw)).dropna(
        subset=["actor_id", "repo_id"]
    )
    is_fork = col("event_type") == FORK
    is_pr_opened = (col("event_type") == PULL_REQUEST) & (col("action") == "opened")
    fork_and_pr_events = events.filter(is_fork | is_pr_opened).select(
        "actor_id", "repo_id", "event_type", "event_at"
    )
    table = BatchLog(target, StructType.fromDDL(_MATCH_SCHEMA), "opened_on")

    def append_matches(batch: DeduplicatedBatch) -> None:
        previous_events = batch.earlier(reach=ceil(within_seconds / DAY)).withColumn(
            "is_new", lit(False)
        )
        candidates = previous_events.unionByName(
            batch.new.withColumn("is_new", lit(True))
        )
        table.add(
            _new_matches(
                candidates.filter(is_fork), candidates.filter(~is_fork), within_seconds
            ),
            batch.batch_id,
        )

    foreach_deduplicated_batch(
        fork_and_pr_events, period_number(col("event_at"), DAY), runner, append_matches
    )
    return table.read().drop("opened_on")


def _new_matches(
    forks: DataFrame, opened_prs: DataFrame, within_seconds: int
) -> DataFrame:
    """Range-join forks to pull requests, keeping the matches where at least one side ``is_new``."""
    join_keys = ["actor_id", "repo_id"]
    # Add a time bucket to the join key so rows only join to nearby events, limiting fan-out for very active actors.
    period = period_number(col("event_at"), max(within_seconds, 1))
    event_struct = struct("event_at", "is_new")
    return (
        forks.select(
            *join_keys,
            event_struct.alias("fork"),
            explode(array(period, period + 1)).alias("period"),
        )
        .join(
            opened_prs.select(
                *join_keys, event_struct.alias("opening"), period.alias("period")
            ),
            [*join_keys, "period"],
        )
        .filter("fork.is_new OR opening.is_new")
        .selectExpr(
            *join_keys, "fork.event_at AS forked_at", "opening.event_at AS opened_at"
        )
        .withColumn("delay_seconds", seconds_between("forked_at", "opened_at"))
        .filter(col("delay_seconds").between(0, within_seconds))
        .withColumn(
            "opened_on",
            date_from_unix_date(period_number(col("opened_at"), DAY).cast("int")),
        )
    )
