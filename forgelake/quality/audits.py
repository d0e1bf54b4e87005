"""Data quality audits of the feed. ``raw`` holds nested events with ``source_file`` and ``line_no`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    stack,
    struct,
    timestamp_seconds,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from forgelake.functions.times import HOUR, file_hour, parse_instant, period_number
from forgelake.operators.joins import lookup
from forgelake.silver.cleaning import clean, flatten
from forgelake.sources.scratch import materialize

_COMPARED_FIELDS = (
    "type",
    "actor.id",
    "actor.login",
    "repo.id",
    "repo.name",
    "created_at",
    "public",
    "payload.push_id",
    "payload.commits",
)

_DRIFT_COLUMNS = {
    "event_type": "type",
    "actor_id": "actor.id",
    "repo_id": "repo.id",
    "is_public": "public",
    "action": "payload.action",
    "num_commits": "array_size(payload.commits.author.name)",
}


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count the rows read, dropped for a null timestamp, dropped as duplicates and kept, per source file."""
    raw_counts = raw.groupBy("source_file").agg(
        count("*").alias("rows_read"),
        count_if(col("created_at").isNull()).alias("null_time_rows"),
    )
    clean_counts = clean(raw).groupBy("source_file").agg(count("*").alias("kept_rows"))
    duplicate_count = col("rows_read") - col("null_time_rows") - col("kept_rows")
    return (
        raw_counts.join(clean_counts, "source_file", "left")
        .fillna(0)
        .select(
            "source_file",
            "rows_read",
            "null_time_rows",
            duplicate_count.alias("duplicate_rows"),
            "kept_rows",
        )
    )


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Return the duplicate event ids and the fields that differ between their copies.

    The small set of duplicate ids is found first. Their fields are compared by 64-bit hashes, which keeps commit
    lists out of every shuffle and lets each task pre-aggregate any number of copies into one small row.
    """

    def hash_field(path: str) -> Column:
        # Spark's hash skips nulls, so include an explicit null flag.
        return xxhash64(
            isnull(path), to_json(path) if path == "payload.commits" else path
        )

    hash_cols = {path: path.replace(".", "_") for path in _COMPARED_FIELDS}
    conflicts = concat_ws(
        ",",
        *(when(F.min(name) != F.max(name), path) for path, name in hash_cols.items()),
    )
    duplicate_ids = materialize(
        raw.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    hashed = raw.withColumns(
        {name: hash_field(path) for path, name in hash_cols.items()}
    )
    return (
        lookup(hashed, duplicate_ids, ["id"])
        .groupBy(col("id").alias("event_id"))
        .agg(
            count("*").alias("copies"),
            count_distinct("source_file").alias("files"),
            conflicts.alias("differing"),
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Return the null count, exact distinct count and most frequent value of each flattened column except commits."""
    flat = flatten(raw).drop("commits")
    frequencies = (
        flat.select(*(col(name).cast("string") for name in flat.columns))
        .unpivot([], flat.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    # Zero-count placeholders ensure every column gets an output row, even when the table is empty.
    one_row = raw.sparkSession.range(1, numPartitions=1)
    placeholders = one_row.select(explode(lit(flat.columns)), lit(None), lit(0))
    row_count = col("rows")
    has_value = col("value").isNotNull()
    return (
        frequencies.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(has_value, 0).otherwise(row_count)).alias("null_count"),
            count("value").alias("distinct_count"),
            F.min(when(has_value, struct(-row_count, "value")))["value"].alias(
                "top_value"
            ),
            F.max(when(has_value, row_count).otherwise(0)).alias("top_count"),
        )
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Return a histogram of the lag in hours from event time to first arrival in a file, with the cumulative share."""
    lag = period_number(file_hour(col("source_file")), HOUR) - period_number(
        parse_instant(col("created_at")), HOUR
    )
    histogram = (
        raw.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(lag).alias("lag_hours"))
        .filter(col("lag_hours").isNotNull())
        .groupBy("lag_hours")
        .agg(count("*").alias("event_count"))
    )
    # Unpartitioned windows are safe here: there is one row per distinct lag, regardless of the number of events.
    running_total, total = (
        F.sum("event_count").over(w)
        for w in (Window.orderBy("lag_hours"), Window.partitionBy())
    )
    return histogram.withColumn("cumulative_share", running_total / total)


def feed_gaps(raw: DataFrame) -> DataFrame:
    """Return the ranges of whole hours, between the first and last file, for which no file was delivered."""
    hour = col("hour")
    delivered_hours = (
        raw.select("source_file")
        .distinct()
        .select(period_number(file_hour(col("source_file")), HOUR).alias("hour"))
        .dropna()
        .distinct()
    )
    # An unpartitioned window is safe here: there is only one row per hour.
    return (
        delivered_hours.withColumn("due", F.lag(hour).over(Window.orderBy(hour)) + 1)
        .filter(hour > col("due"))
        .select(
            timestamp_seconds(col("due") * HOUR).alias("gap_start"),
            timestamp_seconds(hour * HOUR).alias("resumed_at"),
            (hour - col("due")).alias("missing_hours"),
        )
    )


def name_collisions(events: DataFrame) -> DataFrame:
    """Find logins and repository names that map to multiple ids in clean events. Rankings by name merge those ids.

    ``main_id`` has the most events for the name, with ties broken by the smallest id. ``other_events`` counts the
    events of the remaining ids.
    """
    name_ids = stack(
        lit(2),
        lit("actor"),
        "actor_login",
        "actor_id",
        lit("repo"),
        "repo_name",
        "repo_id",
    )
    return (
        events.select(name_ids.alias("name_kind", "name", "id"))
        .dropna()
        .groupBy("name_kind", "name", "id")
        .agg(count("*").alias("events"))
        .groupBy("name_kind", "name")
        .agg(
            count("*").alias("id_count"),
            min_by("id", struct(-col("events"), "id")).alias("main_id"),
            F.max("events").alias("main_events"),
            (F.sum("events") - F.max("events")).alias("other_events"),
        )
        .filter(col("id_count") > 1)
    )


def load_drift(raw: DataFrame, load: DataFrame) -> DataFrame:
    """Measure distribution drift in six columns between the existing rows and a new load, duplicates included.

    ``distance`` is the total variation distance between the two distributions, treating null as a value: 0 if they
    are identical and 1 if they are disjoint. ``new_values`` counts the non-null values found only in the load.
    """
    columns = [
        expr(expression).cast("string").alias(name)
        for name, expression in _DRIFT_COLUMNS.items()
    ]
    combined = raw.select(*columns, lit(False).alias("is_load")).union(
        load.select(*columns, lit(True))
    )
    frequencies = (
        combined.unpivot("is_load", list(_DRIFT_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            count_if(~col("is_load")).alias("earlier"),
            count_if("is_load").alias("loaded"),
        )
    )
    # Zero-count placeholders ensure every column gets an output row, even when both tables are empty.
    one_row = raw.sparkSession.range(1, numPartitions=1)
    placeholders = one_row.select(
        explode(lit(list(_DRIFT_COLUMNS))), lit(None), lit(0), lit(0)
    )
    base_share = try_divide("earlier", lit(raw.count()))
    load_share = try_divide("loaded", lit(load.count()))
    is_null = col("value").isNull()
    is_new = ~is_null & (col("earlier") == 0)
    return (
        frequencies.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(when(is_null, base_share)).alias("null_share_before"),
            F.sum(when(is_null, load_share)).alias("null_share_load"),
            count_if(is_new).alias("new_values"),
            F.sum(when(is_new, col("loaded")).otherwise(0)).alias("new_value_rows"),
            (F.sum(F.abs(base_share - load_share)) / 2).alias("distance"),
        )
    )
