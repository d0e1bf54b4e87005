"""Deduplicate events and partition them by date with a single full-row shuffle.

Deduplication needs rows partitioned by ID, while the write needs them partitioned by date. Nearly all duplicates share
a date, so one shuffle on date and ID hash bucket serves both. Cross-day duplicates are resolved from IDs and times
alone: a marker row with the event's minimum time is added to each of its other dates and outranks the duplicates there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    xxhash64,
)

from forgelake.functions.times import leading_date
from forgelake.operators.joins import broadcast_if_small, lookup
from forgelake.silver.cleaning import deduplicate_events, normalize_events
from forgelake.sources.scratch import snapshot
from forgelake.sources.tables import collect_days

SLICE_ROWS = 500_000

_KEY_ROW_BYTES = 32


def clean_by_day(raw_events: DataFrame, rows_per_slice: int = SLICE_ROWS) -> DataFrame:
    """Return clean events with ``event_date``, with each date hashed into slices of about ``rows_per_slice`` rows.

    The ID and time columns are scanned more than once, so this works best with a columnar source.
    """
    events = normalize_events(raw_events).withColumns(
        {"event_date": leading_date(col("event_time")), "key": xxhash64("event_id")}
    )
    # Hash collisions only cause extra work and don't affect the result.
    is_hot = count("*") > rows_per_slice
    spans_multiple_days = F.min("event_date") != F.max("event_date")
    has_some_null_dates = count("event_date").between(1, count("*") - 1)
    flagged_keys = snapshot(
        events.groupBy("key")
        .agg(
            is_hot.alias("is_hot"),
            (spans_multiple_days | has_some_null_dates).alias("is_scattered"),
        )
        .filter("is_hot OR is_scattered"),
        is_hot=count_if("is_hot"),
        is_scattered=count_if("is_scattered"),
    )

    def get_keys_with_flag(flag: str) -> DataFrame:
        return broadcast_if_small(
            flagged_keys.rows.filter(flag).select("key"),
            flagged_keys.figures[flag] * _KEY_ROW_BYTES,
        )

    markers = _cross_day_markers(
        lookup(events, get_keys_with_flag("is_scattered"), ["key"])
    )
    slice_counts = events.groupBy(col("event_date").alias("day")).agg(
        ceil(count("*") / rows_per_slice).alias("slices")
    )
    if flagged_keys.figures["is_hot"]:
        events = _deduplicate_hot_keys(events, get_keys_with_flag("is_hot"))

    # Safe to broadcast: there is only one row per calendar day.
    repartitioned = (
        events.unionByName(markers, allowMissingColumns=True)
        .join(broadcast(slice_counts), col("event_date").eqNullSafe(col("day")))
        .withColumn("slice", pmod("key", "slices"))
        .repartition("event_date", "slice")
    )
    deduplicated = deduplicate_events(
        repartitioned, within=["event_date", "slice"]
    ).filter("is_marker IS NULL")
    return deduplicated.select(*events.columns).drop("key")


def _cross_day_markers(duplicates: DataFrame) -> DataFrame:
    """Build a marker row with the event's minimum time for every other date on which it has a duplicate."""
    return (
        duplicates.groupBy("event_id")
        .agg(
            F.min("event_time").alias("event_time"),
            collect_days("event_date").alias("days"),
        )
        .select(
            "event_id", "event_time", inline("days"), xxhash64("event_id").alias("key")
        )
        .filter(~col("event_date").eqNullSafe(leading_date(col("event_time"))))
        .withColumn("is_marker", lit(True))
    )


def _deduplicate_hot_keys(events: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Deduplicate IDs with more rows than fit in a slice, reducing them map-side first to avoid skew."""
    return events.join(hot_keys, "key", "left_anti").union(
        deduplicate_events(events.join(hot_keys, "key", "left_semi"))
    )
