"""Incrementally maintained event counts per day and type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from forgelake.gold.summaries import TOTAL_COLUMN, with_fecha
from forgelake.silver.updates import plan_merge
from forgelake.sources.lake import Lake
from forgelake.sources.tables import Table

_COUNT_SCHEMA = f"event_type string, {TOTAL_COLUMN} bigint, fecha date"
_LEDGER_SCHEMA = "event_id string, event_type string, event_date date"


class DailyCounts:
    """Maintains the gold table ``daily_counts`` and a narrow ledger of the group each event was counted in.

    The ledger identifies a corrected event's previous group, whether or not the load has been merged into silver.
    """

    def __init__(self, lake: Lake):
        self._counts = Table(
            lake.gold / "daily_counts", _COUNT_SCHEMA, day_column="fecha"
        )
        self._ledger = Table(
            lake.ops / "counted_events", _LEDGER_SCHEMA, day_column="event_date"
        )

    def exists(self) -> bool:
        """Check whether the counts table exists."""
        return self._counts.exists()

    def read(self) -> DataFrame:
        """Read the counts, first completing any interrupted update."""
        self._counts.finish_update()
        return self._counts.read()

    def rebuild(self, events: DataFrame) -> None:
        """Rebuild the ledger and all counts from the given clean events."""
        self._counts.write(
            _count_by_date_and_type(self._ledger.write(_to_ledger_entries(events)))
        )

    def apply_load(self, incoming_events: DataFrame) -> None:
        """Recompute the days affected by a load of clean events, including the previous days of corrected events.

        Recomputing days instead of applying deltas makes this idempotent. The counts are written first: once the
        ledger has changed, a rerun could no longer determine the previous days of corrected events.
        """
        self._counts.finish_update()
        merge_plan = plan_merge(self._ledger, _to_ledger_entries(incoming_events))
        self._counts.update(_count_by_date_and_type(merge_plan.rows), merge_plan.days)
        merge_plan.apply()


def _to_ledger_entries(events: DataFrame) -> DataFrame:
    return with_fecha(events).select(
        "event_id", "event_type", col("fecha").alias("event_date")
    )


def _count_by_date_and_type(entries: DataFrame) -> DataFrame:
    return entries.groupBy(col("event_date").alias("fecha"), "event_type").agg(
        count("*").alias(TOTAL_COLUMN)
    )
