"""Jobs that build and maintain the silver layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forgelake.functions.times import is_iso_timestamp
from forgelake.silver import cleaning, loads, star_schema, updates
from forgelake.silver.loads import (
    ACTIVITY_COLUMNS,
    load_events,
    load_incoming_events,
    load_timed_events,
)
from forgelake.silver.name_history import actor_login_history, repo_name_history
from forgelake.silver.storage import export_bronze_as_json, write_clean_events
from forgelake.sources.event_files import list_hourly_entries, read_events
from forgelake.sources.inputs import prepare_bronze_folder, read_input
from forgelake.sources.lake import Lake
from forgelake.sources.scratch import materialize
from forgelake.sources.tables import Table


def scan_listed_files(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    days: Sequence[date] = (date(2025, 1, 1), date(2025, 1, 2)),
    hours: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Read only the bronze files for the given days and hours, keeping each record's file name."""
    bronze_folder = prepare_bronze_folder(spark, data_dir, lake or Lake.fresh(spark))
    records = read_events(
        bronze_folder, list_hourly_entries(bronze_folder, days, hours)
    )
    events = cleaning.overview(cleaning.flatten(records, "file_name"), "file_name")
    return events.select("file_name", *events.drop("file_name").columns)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested events to the eleven silver columns, before any cleaning."""
    return cleaning.flatten(read_input(spark, data_dir, "raw_events"))


def typed_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten events and parse ``event_time`` as a timestamp. Malformed values become null."""
    return cleaning.flatten_with_typed_time(read_input(spark, data_dir, "raw_events"))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by ID without lowercasing names or filtering out null event times."""
    return cleaning.overview(
        cleaning.deduplicate_events(_read_flattened_events(spark, data_dir))
    )


def normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the login and repository name of every raw event without dropping any rows."""
    return cleaning.overview(
        cleaning.lowercase_names(_read_flattened_events(spark, data_dir))
    )


def filter_null_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw events with a null ``event_time``. Duplicates are kept."""
    return cleaning.overview(
        cleaning.drop_null_event_time(_read_flattened_events(spark, data_dir))
    )


def clean_events(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the silver table: one row per event, with lowercase names, partitioned by date."""
    lake = lake or Lake.fresh(spark)
    return cleaning.overview(
        write_clean_events(lake, read_input(spark, data_dir, "raw_events"))
    )


def preview_events(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return a small, deterministic sample of clean events."""
    return cleaning.preview(read_input(spark, data_dir, "raw_events"), count)


def silver_json_export(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Clean the events in the bronze files and export them as JSON Lines."""
    lake = lake or Lake.fresh(spark)
    bronze_folder = prepare_bronze_folder(spark, data_dir, lake)
    return cleaning.overview(
        export_bronze_as_json(bronze_folder, lake.silver / "json_export", single_file)
    )


def fact_events(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the fact table, one narrow row per clean event."""
    events = load_events(spark, data_dir, lake, *ACTIVITY_COLUMNS, "push_id")
    return _write_silver_table(star_schema.fact_events(events), lake, "fact_events")


def dim_actor(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the actor dimension, with each actor's latest login."""
    return _write_silver_table(
        star_schema.dim_actor(load_events(spark, data_dir, lake)), lake, "dim_actor"
    )


def dim_repo(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build the repository dimension, with each repository's latest name."""
    return _write_silver_table(
        star_schema.dim_repo(load_events(spark, data_dir, lake)), lake, "dim_repo"
    )


def dim_actor_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of actor logins, for point-in-time lookups of a login's owner."""
    return _write_silver_table(
        actor_login_history(load_timed_events(spark, data_dir, lake)),
        lake,
        "dim_actor_history",
    )


def dim_repo_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of repository names, for point-in-time reporting on facts."""
    return _write_silver_table(
        repo_name_history(load_timed_events(spark, data_dir, lake)),
        lake,
        "dim_repo_history",
    )


def fact_commits(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Explode push events into a commit fact table with one row per repository and commit."""
    return _write_silver_table(
        star_schema.fact_commits(load_timed_events(spark, data_dir, lake)),
        lake,
        "fact_commits",
    )


def silver_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the incoming load into the silver table, building the table first if it doesn't exist."""
    lake = lake or Lake.fresh(spark)
    table = loads.prepare_silver_table(spark, data_dir, lake)
    load = loads.get_incoming_load(spark, data_dir, lake)
    load.merge()
    return load.with_outcomes(cleaning.overview(table.read()))


def silver_backfill(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    first_day: date = date(2025, 1, 15),
    last_day: date = date(2025, 1, 31),
) -> DataFrame:
    """Backfill a date range in silver and return daily before and after counts of events with valid timestamps."""
    table = loads.prepare_silver_table(spark, data_dir, lake or Lake.fresh(spark))

    def count_by_date(alias: str) -> DataFrame:
        return (
            table.read()
            .filter(is_iso_timestamp(col("event_time")))
            .groupBy("event_date")
            .agg(F.count("*").alias(alias))
        )

    counts_before = materialize(count_by_date("events_before"))
    all_events = read_input(spark, data_dir, "raw_events").union(
        read_input(spark, data_dir, "incoming_events")
    )
    updates.backfill(table, all_events, first_day, last_day)
    return (
        counts_before.join(count_by_date("events_after"), "event_date", "full")
        .fillna(0)
        .withColumn("in_range", col("event_date").between(first_day, last_day))
    )


def dim_actor_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the incoming load into the actor dimension, rebuilding it first if it's missing or lacks ``last_seen``."""
    lake = lake or Lake.fresh(spark)
    table = Table(lake.silver / "dim_actor")
    table.finish_update()
    if not table.exists() or "last_seen" not in table.read().columns:
        table.write(
            updates.build_actor_dimension(
                loads.load_pre_merge_events(spark, data_dir, lake)
            )
        )
    return updates.upsert_actors(
        table, updates.build_actor_dimension(load_incoming_events(spark, data_dir))
    )


def _read_flattened_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flatten_with_details(read_input(spark, data_dir, "raw_events"))


def _write_silver_table(df: DataFrame, lake: Lake | None, table_name: str) -> DataFrame:
    return Table((lake or Lake.fresh(df.sparkSession)).silver / table_name).write(df)
