"""Slowly changing dimensions (SCD Type 2) for repository names and actor logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack

from forgelake.operators.sequences import CHUNK, with_previous, with_running_total
from forgelake.sources.scratch import materialize


def repo_name_history(timed_events: DataFrame) -> DataFrame:
    """Build the history of repository names. See :func:`name_history`."""
    return name_history(timed_events, "repo_id", "repo_name")


def actor_login_history(timed_events: DataFrame) -> DataFrame:
    """Build the history of actor logins. See :func:`name_history`."""
    return name_history(timed_events, "actor_id", "actor_login")


def name_history(
    timed_events: DataFrame, key_column: str, name_column: str
) -> DataFrame:
    """Return one row per key and run of consecutive events with the same name, along with its validity period.

    Reverting to an earlier name starts a new version. ``valid_to`` is null for the current version. Renames are rare,
    so only the events of renamed keys are sorted. All other keys need only a simple aggregation.
    """
    valid_events = timed_events.dropna(subset=[key_column, name_column])
    events = materialize(
        valid_events.select(
            col(key_column).alias("key"),
            "event_at",
            "event_id",
            col(name_column).alias("name"),
        )
    )
    key_summary = materialize(
        events.groupBy("key", "name")
        .agg(F.min("event_at").alias("first_at"), count("*").alias("events"))
        .groupBy("key")
        .agg(
            lit(1).alias("version"),
            F.min("name").alias("name"),
            F.min("first_at").alias("valid_from"),
            lit(None).cast("timestamp").alias("valid_to"),
            lit(True).alias("is_current"),
            F.sum("events").alias("event_count"),
            (count("*") > 1).alias("was_renamed"),
        )
    )
    never_renamed = key_summary.filter(~col("was_renamed")).drop("was_renamed")
    renamed = _versions(
        events.join(key_summary.filter("was_renamed"), "key", "left_semi")
    )
    return never_renamed.unionByName(renamed).withColumnsRenamed(
        {"key": key_column, "name": name_column}
    )


def _versions(events: DataFrame) -> DataFrame:
    partial_runs = with_running_total(
        materialize(_aggregate_partial_runs(events)),
        ["key"],
        ["piece"],
        "opens_version",
    )

    # Each partial run emits two rows: one for its own version and one with a candidate valid_to for the previous one.
    version = col("running_total").cast("int")
    null = lit(None)
    version_rows = stack(
        lit(2),
        *(version, col("name"), col("first_at"), null, col("events")),
        *(version - 1, null, null, col("first_at"), null),
    )
    return (
        partial_runs.select(
            "key",
            version_rows.alias("version", "name", "valid_from", "valid_to", "events"),
        )
        .filter(col("version") > 0)
        .groupBy("key", "version")
        .agg(
            F.min("name").alias("name"),
            F.min("valid_from").alias("valid_from"),
            F.min("valid_to").alias("valid_to"),
            F.min("valid_to").isNull().alias("is_current"),
            F.sum("events").alias("event_count"),
        )
    )


def _aggregate_partial_runs(events: DataFrame) -> DataFrame:
    """Aggregate runs of the same name within each chunk. ``piece`` 0 continues the previous chunk's last run."""
    sort_columns = ["event_at", "event_id"]
    name_changed = ~col("previous.name").eqNullSafe(col("name"))
    running_window = (
        Window.partitionBy("key", CHUNK)
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_previous(events, ["key"], sort_columns, ["name"])
        .withColumn("piece", count_if(name_changed).over(running_window))
        .groupBy("key", CHUNK, "piece", "name")
        .agg(F.min("event_at").alias("first_at"), count("*").alias("events"))
        .withColumn("opens_version", (col("piece") > 0).cast("int"))
    )
