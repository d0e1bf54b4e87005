"""Helpers that load clean events for jobs.

Cleaning is the most expensive step of nearly every job. The silver table is already cleaned and includes every
incremental load merged since it was built, so jobs read from it whenever possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.silver.cleaning import clean, parse_event_time
from forgelake.silver.storage import (
    events_table,
    write_clean_events,
    read_silver_events,
)
from forgelake.silver.updates import IncrementalLoad
from forgelake.sources.inputs import read_input
from forgelake.sources.lake import Lake
from forgelake.sources.tables import Table

# Most analyses need only these columns and the event time.
ACTIVITY_COLUMNS = ("actor_id", "repo_id", "event_type")


def load_events(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, *columns: str
) -> DataFrame:
    """Load one clean row per event from the silver table if it exists, otherwise from the raw events.

    Pass the ``columns`` needed in addition to ``event_id`` and ``event_time`` to reduce the cost of cleaning.
    """
    if lake and events_table(lake).exists():
        return read_silver_events(lake)
    return clean(read_input(spark, data_dir, "raw_events"), columns or None)


def load_timed_events(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, *columns: str
) -> DataFrame:
    """Like :func:`load_events`, but keep only rows with a valid timestamp and add ``event_at`` and ``event_date``."""
    return parse_event_time(load_events(spark, data_dir, lake, *columns))


def load_incoming_events(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and clean the events in the incoming load."""
    return clean(read_input(spark, data_dir, "incoming_events"), columns or None)


def get_incoming_load(
    spark: SparkSession, data_dir: str, lake: Lake
) -> IncrementalLoad:
    """Return the incoming events as an incremental load to merge into the lake."""
    return IncrementalLoad(lake, read_input(spark, data_dir, "incoming_events"))


def load_pre_merge_events(
    spark: SparkSession, data_dir: str, lake: Lake, *columns: str
) -> DataFrame:
    """Like :func:`load_events`, but exclude the incoming load even if it has already been merged into silver."""
    if events_table(lake).exists():
        return get_incoming_load(spark, data_dir, lake).events_before()
    return load_events(spark, data_dir, None, *columns)


def prepare_silver_table(spark: SparkSession, data_dir: str, lake: Lake) -> Table:
    """Return the silver table, building it from the raw events if missing and completing any interrupted update."""
    table = events_table(lake)
    if not table.exists():
        write_clean_events(lake, read_input(spark, data_dir, "raw_events"))
    table.finish_update()
    return table
