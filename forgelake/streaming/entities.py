"""Current state of events, repositories and tickets. Each function streams into a table and returns that table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from forgelake.functions.times import DAY, period_number
from forgelake.silver.cleaning import (
    drop_null_event_time,
    flatten,
    flatten_with_details,
    lowercase_names,
    parse_event_time,
)
from forgelake.silver.storage import to_silver_schema
from forgelake.sources.event_files import parse_events
from forgelake.sources.locations import Location
from forgelake.sources.schemas import ISSUE, PULL_REQUEST
from forgelake.streaming.live_table import LiveTable
from forgelake.streaming.redelivery import (
    DeduplicatedBatch,
    BatchLog,
    foreach_deduplicated_batch,
    id_bucket,
)
from forgelake.streaming.runner import StreamRunner


def silver_events(
    lines: DataFrame, target: Location, runner: StreamRunner
) -> DataFrame:
    """Clean streamed bronze lines into a day-partitioned table, keeping each event's first record with a timestamp."""
    events = to_silver_schema(
        lowercase_names(drop_null_event_time(flatten(parse_events(lines))))
    )
    table = BatchLog(target, events.schema, "event_date")

    def append_batch(batch: DeduplicatedBatch) -> None:
        table.add(batch.new, batch.batch_id)

    foreach_deduplicated_batch(
        events, id_bucket(col("event_id")), runner, append_batch, ["event_id"]
    )
    return table.read()


def repo_dimension(raw: DataFrame, target: Location, runner: StreamRunner) -> DataFrame:
    """Track each repository's latest name and first and last seen times, regardless of arrival order.

    Duplicates do not affect min and max aggregates, so no deduplication state is needed.
    """
    repos = (
        parse_event_time(lowercase_names(flatten(raw)))
        .dropna(subset=["repo_id", "repo_name"])
        .groupBy("repo_id")
        .agg(
            F.max(struct("event_at", "repo_name"))["repo_name"].alias("repo_name"),
            F.min("event_at").alias("first_seen"),
            F.max("event_at").alias("last_seen"),
        )
    )
    table = LiveTable(target, repos.schema, ["repo_id"])
    runner.for_each_batch(repos, table.upsert)
    return table.read()


def ticket_states(raw: DataFrame, target: Location, runner: StreamRunner) -> DataFrame:
    """Track the state, last change time and reopen count of each issue and pull request.

    The latest change by event time determines the state. Ties resolve to closed.
    """
    keys = ["repo_id", "event_type", "ticket_number"]
    action = col("action")
    changes = (
        parse_event_time(flatten_with_details(raw))
        .filter(
            col("event_type").isin(ISSUE, PULL_REQUEST)
            & action.isin("opened", "reopened", "closed")
        )
        .select(*keys, "event_at", "action")
        .dropna()
    )
    state_columns = [
        when(action == "closed", "closed").otherwise("open").alias("state"),
        col("event_at").alias("changed_at"),
        (action == "reopened").cast("bigint").alias("reopen_count"),
    ]
    table = LiveTable(target, changes.select(*keys, *state_columns).schema, keys)
    last_closed_at = F.max(when(col("state") == "closed", col("changed_at")))

    def apply_changes(batch: DeduplicatedBatch) -> None:
        table.accumulate(
            batch.new.select(*keys, *state_columns),
            batch.batch_id,
            when(last_closed_at == F.max("changed_at"), "closed")
            .otherwise("open")
            .alias("state"),
            F.max("changed_at").alias("changed_at"),
            F.sum("reopen_count").alias("reopen_count"),
        )

    foreach_deduplicated_batch(
        changes, period_number(col("event_at"), DAY), runner, apply_changes
    )
    return table.read()
