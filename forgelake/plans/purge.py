"""Delete accounts from a lake, across every login they have used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from forgelake.gold.daily_counts import DailyCounts
from forgelake.plans.medallion import refresh_derived_layers
from forgelake.silver.storage import events_table
from forgelake.silver.updates import latest_changes
from forgelake.sources.lake import Lake, ValidationError
from forgelake.sources.scratch import materialize, snapshot
from forgelake.sources.tables import Table, collect_days, day_partition_filter


def purge_logins(lake: Lake, logins: DataFrame) -> None:
    """Delete the events for the given lowercase logins, and all other events by the same actors.

    Only the affected date partitions are rewritten, then the star schema, summaries and daily counts are refreshed.
    Per-actor deletion counts are logged before anything is deleted. Bronze is left unchanged.
    """
    table = events_table(lake)
    table.finish_update()

    def read_flagged() -> DataFrame:
        return table.read().join(logins.toDF("actor_login"), "actor_login", "left_semi")

    actor_ids = materialize(read_flagged().select("actor_id").dropna().distinct())

    def find_events_to_delete() -> DataFrame:
        by_id = table.read().join(actor_ids, "actor_id", "left_semi")
        return by_id.unionByName(read_flagged().filter("actor_id IS NULL")).select(
            "event_id", "actor_id", "event_date"
        )

    to_delete = snapshot(find_events_to_delete(), days=collect_days("event_date"))
    counts = to_delete.rows.groupBy("actor_id").agg(count("*").alias("deleted_events"))
    # If a run stops before deleting, the retry sees the same silver version and overwrites the same log entry.
    Table(lake.ops / "purge_log" / f"silver_version={table.version()}").write(counts)

    if days := {row[0] for row in to_delete.figures["days"]}:
        if (changes := latest_changes(lake)).exists():
            changes.write(lake.root.spark.createDataFrame([], changes.schema))
        deleted_ids = to_delete.rows.select(col("event_id").alias("deleted_id"))
        is_deleted = col("event_id").eqNullSafe(col("deleted_id"))
        table.update(
            table.read()
            .filter(day_partition_filter("event_date", days))
            .join(deleted_ids, is_deleted, "left_anti"),
            days,
        )
    refresh_derived_layers(lake)
    if (daily_counts := DailyCounts(lake)).exists():
        daily_counts.rebuild(table.read())

    dimension_rows = (
        Table(lake.silver / "dim_actor").read().join(actor_ids, "actor_id", "left_semi")
    )
    if (
        remaining := find_events_to_delete()
        .select("actor_id")
        .union(dimension_rows.select("actor_id"))
        .first()
    ):
        raise ValidationError(
            f"Actor {remaining.actor_id} is still in the lake after its purge."
        )


def purge_log(lake: Lake) -> DataFrame:
    """Return each purged ``actor_id``, its ``deleted_events`` count and the ``silver_version`` it was purged from."""
    return Table(
        lake.ops / "purge_log",
        "actor_id bigint, deleted_events bigint, silver_version string",
    ).read()


def read_facts_with_names(lake: Lake) -> DataFrame:
    """Read the fact table, enriched with the actor login and repository name from the dimensions."""
    facts = Table(lake.silver / "fact_events").read()
    for dimension, key, name_col in (
        ("dim_actor", "actor_id", "actor_login"),
        ("dim_repo", "repo_id", "repo_name"),
    ):
        names = (
            Table(lake.silver / dimension)
            .read()
            .select(col(key).alias("named_id"), name_col)
        )
        facts = facts.join(names, col(key).eqNullSafe(col("named_id"))).drop("named_id")
    return facts.select(
        "event_id",
        "event_time",
        "event_type",
        "actor_id",
        "repo_id",
        "actor_login",
        "repo_name",
    )
