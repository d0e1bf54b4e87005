"""Storage for clean events: a date-partitioned Parquet table and a JSON export for external consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgelake.functions.times import leading_date
from forgelake.session import is_local
from forgelake.silver.by_day import clean_by_day
from forgelake.silver.cleaning import SILVER_FIELDS, clean, with_commit_details
from forgelake.sources.event_files import read_events
from forgelake.sources.lake import Lake, ValidationError
from forgelake.sources.locations import Location
from forgelake.sources.schemas import FLAT_EVENT_SCHEMA
from forgelake.sources.tables import Table

STORED_EVENT_SCHEMA = f"{FLAT_EVENT_SCHEMA}, event_date date"


def events_table(lake: Lake) -> Table:
    """Return the silver table, partitioned by ``event_date``."""
    return Table(
        lake.silver / "clean_events", STORED_EVENT_SCHEMA, day_column="event_date"
    )


def to_silver_schema(events: DataFrame) -> DataFrame:
    """Select the silver table's columns. ``event_date`` is null unless ``event_time`` starts with a valid date."""
    return events.select(
        *SILVER_FIELDS, leading_date(col("event_time")).alias("event_date")
    )


def write_clean_events(
    lake: Lake, raw_events: DataFrame, one_shuffle: bool | None = None
) -> DataFrame:
    """Clean the raw events, overwrite the silver table with them, and return the stored rows.

    ``one_shuffle`` produces the same rows with half the shuffle volume, but needs extra scans of IDs and times.
    It is the default except in local mode, where those scans cost more than the second shuffle.
    """
    if one_shuffle is None:
        one_shuffle = not is_local(raw_events.sparkSession)
    events = (
        clean_by_day(raw_events).select(*SILVER_FIELDS, "event_date")
        if one_shuffle
        else to_silver_schema(clean(raw_events))
    )
    return events_table(lake).write(events, gathered=one_shuffle)


def read_silver_events(lake: Lake) -> DataFrame:
    """Read the silver table with commit details, as input for the star schema, gold tables and analyses."""
    table = events_table(lake)
    if table.is_mid_update():
        raise ValidationError(
            f"An update of {table.location.path} is unfinished. If it has stopped, run it again."
        )
    return with_commit_details(table.read())


def export_json(
    events: DataFrame, target: Location, single_file: bool = False
) -> DataFrame:
    """Overwrite ``target`` with the silver columns as JSON Lines, then read back and return the export.

    Use ``single_file`` only for small exports: cleaning still runs in parallel, but a single task writes the output.
    """
    export_df = events.select(*SILVER_FIELDS)
    target.writer(export_df.repartition(1) if single_file else export_df).json(
        target.path, mode="overwrite"
    )
    return target.read("json", FLAT_EVENT_SCHEMA)


def export_bronze_as_json(
    bronze: Location, target: Location, single_file: bool = False
) -> DataFrame:
    """Clean the events in a bronze folder and export them with :func:`export_json`."""
    if target.overlaps(bronze):
        raise ValueError(
            f"The export at {target.path} would overwrite, or be read as, the input at {bronze.path}."
        )
    return export_json(clean(read_events(bronze)), target, single_file)
