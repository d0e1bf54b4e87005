"""Apply incremental loads to silver tables. All updates are idempotent and safe to retry after an interruption."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit, struct, to_json, when

from forgelake.functions.checksums import checksum
from forgelake.functions.times import parse_instant
from forgelake.operators.ranking import first_per_key
from forgelake.silver.cleaning import clean, with_commit_details
from forgelake.silver.storage import (
    STORED_EVENT_SCHEMA,
    to_silver_schema,
    events_table,
    read_silver_events,
)
from forgelake.sources.lake import Lake
from forgelake.sources.scratch import materialize, snapshot
from forgelake.sources.tables import Day, Table, collect_days, day_partition_filter

_ACTOR_ATTRIBUTES = ("actor_login", "actor_display_login", "last_seen")


@dataclass(frozen=True)
class MergePlan:
    """A planned upsert of one load into an events table.

    ``days`` are the affected partitions and ``rows`` is their new content, valid until :meth:`apply` is called.
    ``changes`` has each incoming ``event_id`` with its ``outcome`` ('inserted' or 'replaced') and any previous row.
    """

    table: Table
    days: set[Day]
    rows: DataFrame
    changes: DataFrame

    def apply(self, version: str | None = None) -> None:
        """Overwrite the affected day partitions."""
        self.table.update(self.rows, self.days, version)


class IncrementalLoad:
    """A batch of raw nested events to merge into a lake's silver table.

    The lake stores the change set of its latest merge, versioned by load. A retried merge therefore reports the
    same outcomes, and downstream tables can catch up on a load that is already merged into silver.
    """

    def __init__(self, lake: Lake, raw_df: DataFrame):
        self._lake, self._raw = lake, raw_df
        self._table = events_table(lake)
        self._changes = latest_changes(lake)

    @cached_property
    def version(self) -> str:
        """The silver table version after this load is merged, derived only from the load's rows."""
        # Serialize to JSON first because Spark's hash ignores nulls.
        return "load-{}-{}".format(
            *self._raw.agg(count("*"), checksum(to_json(struct("*")))).first()
        )

    def is_merged(self) -> bool:
        """Return whether this load is the most recent update applied to silver."""
        self._table.finish_update()
        current_version = self._table.version()
        return (
            bool(current_version)
            and current_version == self._changes.version() == self.version
        )

    def merge(self) -> None:
        """Clean and upsert the load's events, unless they are already merged."""
        if not self.is_merged():
            plan = plan_merge(self._table, to_silver_schema(clean(self._raw)))
            self._changes.write(plan.changes, self.version)
            plan.apply(self.version)

    def events_before(self) -> DataFrame:
        """Return the silver events as they were before this load, whether or not it has been merged."""
        if not self.is_merged():
            return read_silver_events(self._lake)
        unchanged_df = self.with_outcomes(self._table.read()).filter("outcome = 'kept'")
        return with_commit_details(
            unchanged_df.unionByName(
                self._changes.read().filter("outcome = 'replaced'")
            ).drop("outcome")
        )

    def with_outcomes(self, events_df: DataFrame) -> DataFrame:
        """Add each event's ``outcome`` from the completed merge, or 'kept' for events not in the load."""
        outcomes_df = self._changes.read().select(
            col("event_id").alias("loaded_id"), "outcome"
        )
        joined_df = events_df.join(
            outcomes_df, col("event_id").eqNullSafe(col("loaded_id")), "left"
        )
        return joined_df.drop("loaded_id").fillna({"outcome": "kept"})


def latest_changes(lake: Lake) -> Table:
    """Return the table that stores :attr:`MergePlan.changes` for the latest merge into silver."""
    return Table(lake.ops / "latest_merge", f"{STORED_EVENT_SCHEMA}, outcome string")


def plan_merge(table: Table, incoming_df: DataFrame) -> MergePlan:
    """Plan an upsert on ``event_id``, replacing matching rows regardless of their day partition.

    ``incoming_df`` must have the table's columns and one row per ID. The full-table scan reads only the ID column;
    complete rows are read only from the affected partitions.
    """
    table.finish_update()
    days_agg = collect_days("event_date")
    source = snapshot(incoming_df, days=days_agg)
    source_ids_df = source.rows.select(col("event_id").alias("loaded_id"))
    join_condition = col("event_id").eqNullSafe(col("loaded_id"))

    target_df = table.read()
    matched = snapshot(
        target_df.select("event_id", "event_date").join(
            source_ids_df, join_condition, "left_semi"
        ),
        days=days_agg,
    )
    affected_days = {
        row[0] for side in (source, matched) for row in side.figures["days"]
    }

    matched_ids_df = matched.rows.select(col("event_id").alias("loaded_id"))
    unchanged_df = target_df.filter(
        day_partition_filter("event_date", affected_days)
    ).join(matched_ids_df, join_condition, "left_anti")
    candidates_df = target_df.filter(
        day_partition_filter("event_date", {row[0] for row in matched.figures["days"]})
    )
    replaced_df = candidates_df.join(
        matched_ids_df, join_condition, "left_semi"
    ).withColumn("outcome", lit("replaced"))
    inserted_df = source.rows.join(
        matched_ids_df, join_condition, "left_anti"
    ).selectExpr("event_id", "'inserted' AS outcome")
    return MergePlan(
        table,
        affected_days,
        unchanged_df.unionByName(source.rows),
        replaced_df.unionByName(inserted_df, allowMissingColumns=True),
    )


def backfill(table: Table, raw_df: DataFrame, start_date: date, end_date: date) -> None:
    """Rebuild an inclusive date range from all raw events received so far. Other partitions are unchanged."""
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    # Deduplication keeps an event's earliest copy, so rows before the range can affect it but later rows cannot.
    candidates_df = raw_df.filter(
        col("created_at") < (end_date + timedelta(1)).isoformat()
    )
    table.write_days(
        to_silver_schema(clean(candidates_df)).filter(
            col("event_date").between(start_date, end_date)
        ),
        days,
    )


def build_actor_dimension(events_df: DataFrame) -> DataFrame:
    """Build the actor dimension from each actor's latest event, with ``last_seen`` as the latest valid timestamp."""
    timestamped_df = events_df.withColumn("last_seen", parse_instant(col("event_time")))
    latest_df = first_per_key(
        timestamped_df,
        ["actor_id"],
        [desc("last_seen"), desc("event_time"), desc("event_id")],
    )
    return latest_df.select("actor_id", *_ACTOR_ATTRIBUTES)


def upsert_actors(table: Table, incoming_df: DataFrame) -> DataFrame:
    """Upsert :func:`build_actor_dimension` rows into the dimension and return it with each actor's ``outcome``.

    An existing actor is updated only by a strictly newer record, so late-arriving events cannot restore an old login.
    Rows with a null ID or timestamp are stored for referential integrity but are not returned.
    """
    table.finish_update()
    old, new = col("old"), col("new")
    outcome = (
        when(
            old.isNull() | (old["last_seen"].isNull() & new["last_seen"].isNotNull()),
            "inserted",
        )
        .when(
            new["last_seen"].isNull() | (new["last_seen"] <= old["last_seen"]), "kept"
        )
        .when(new["actor_login"].eqNullSafe(old["actor_login"]), "refreshed")
        .otherwise("renamed")
    )
    join_key = struct("actor_id").alias("actor")
    attributes = struct(*_ACTOR_ATTRIBUTES)
    merged_df = materialize(
        table.read()
        .select(join_key, attributes.alias("old"))
        .join(incoming_df.select(join_key, attributes.alias("new")), "actor", "full")
        .select(
            "actor.*",
            when(outcome == "kept", old).otherwise(new).alias("standing"),
            outcome.alias("outcome"),
        )
        .select("actor_id", "standing.*", "outcome")
    )
    table.update(merged_df.drop("outcome"))
    return merged_df.dropna(subset=["actor_id", "last_seen"])
