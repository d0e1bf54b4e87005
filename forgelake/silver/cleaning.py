"""Flatten, normalize and deduplicate raw events into one row per event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    broadcast,
    col,
    lower,
    transform,
)

from forgelake.functions.text import first_line
from forgelake.functions.times import (
    is_iso_timestamp,
    parse_instant,
    parse_leading_date,
    parse_iso_timestamp,
)
from forgelake.operators.ranking import first_per_key, min_per_key

# Maps each silver column to its source field in the nested event.
SILVER_FIELDS = {
    "event_id": "id",
    "event_type": "type",
    "actor_id": "actor.id",
    "actor_login": "actor.login",
    "actor_display_login": "actor.display_login",
    "repo_id": "repo.id",
    "repo_name": "repo.name",
    "event_time": "created_at",
    "is_public": "public",
    "push_id": "payload.push_id",
    "commits": "payload.commits",
}

# Payload fields that some analyses need but that aren't stored in silver.
_DETAIL_FIELDS = {
    "action": "payload.action",
    "ticket_number": "payload.number",
    "forkee_id": "payload.forkee.id",
}

# Deduplication keeps the first row per event, sorted ascending by these columns.
_DEDUP_ORDER = ("event_time", "actor_id", "repo_id", "event_type", "push_id")
_LINEAGE_COLUMNS = ("source_file", "line_no")
_TIEBREAK_COLUMNS = (
    "actor_login",
    "actor_display_login",
    "repo_name",
    "is_public",
    "num_commits",
    "commits",
)


def flatten(raw_events: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten raw events to the eleven silver columns without changing values or dropping rows."""
    return raw_events.select(
        *(col(path).alias(name) for name, path in SILVER_FIELDS.items()), *extra_columns
    )


def flatten_with_details(raw_events: DataFrame) -> DataFrame:
    """Like :func:`flatten`, but include commit and payload details and any available lineage columns."""
    fields = [
        col(path).alias(name)
        for name, path in {**SILVER_FIELDS, **_DETAIL_FIELDS}.items()
    ]
    return with_commit_details(
        raw_events.select(
            *fields, *(name for name in _LINEAGE_COLUMNS if name in raw_events.columns)
        )
    )


def with_commit_details(events: DataFrame) -> DataFrame:
    """Add the commit count and an array column per commit field. All are null when ``commits`` is null.

    Commits account for most of an event's size. Column pruning lets a job read and shuffle only the fields it uses.
    """
    return events.withColumns(
        {
            # Any field gives the array size, and this one is the cheapest to read.
            "num_commits": array_size("commits.author.name"),
            "commit_shas": col("commits.sha"),
            "commit_authors": col("commits.author"),
            "commit_messages": col("commits.message"),
            "commit_subjects": transform("commits.message", first_line),
        }
    )


def lowercase_names(events: DataFrame) -> DataFrame:
    """Lowercase logins and repository names, which are case-insensitive in the source system."""
    return events.withColumns(
        {name: lower(name) for name in ("actor_login", "repo_name")}
    )


def drop_null_event_time(events: DataFrame) -> DataFrame:
    """Drop rows with a null ``event_time``. Rows with a malformed value are kept."""
    return events.filter("event_time IS NOT NULL")


def normalize_events(raw_events: DataFrame) -> DataFrame:
    """Flatten raw events, drop rows with a null ``event_time`` and lowercase names. Duplicates are kept."""
    return lowercase_names(drop_null_event_time(flatten_with_details(raw_events)))


def deduplicate_events(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep one row per ``event_id``, treating null as a single ID. The result is independent of input order.

    Rows with a null ``event_time`` rank last. Columns in ``within`` are added to the deduplication key.
    """
    time_column, *tiebreakers = _dedup_order(events)
    return first_per_key(
        events, [*within, "event_id"], [asc_nulls_last(time_column), *tiebreakers]
    )


def clean(raw_events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Flatten raw events, drop rows with a null ``event_time``, lowercase names and deduplicate by ID.

    If ``columns`` is given, return only those plus ``event_id`` and ``event_time``. Sort columns after the last
    requested one in the deduplication order can't affect the result, so they are neither read nor shuffled.
    """
    events = normalize_events(raw_events)
    if columns is None:
        return deduplicate_events(events)
    output_columns = list(dict.fromkeys(["event_time", *columns]))
    sort_columns = _dedup_order(events)
    if set(output_columns) <= set(sort_columns):
        deduplicated = min_per_key(
            events,
            ["event_id"],
            sort_columns[: max(map(sort_columns.index, output_columns)) + 1],
        )
    else:
        deduplicated = deduplicate_events(events)
    return deduplicated.select("event_id", *output_columns)


def parse_event_time(events: DataFrame) -> DataFrame:
    """Keep rows with a valid ``event_time`` and parse it into ``event_at`` and the UTC ``event_date``."""
    event_time = col("event_time")
    return events.filter(is_iso_timestamp(event_time)).withColumns(
        {
            "event_at": parse_iso_timestamp(event_time),
            "event_date": parse_leading_date(event_time),
        }
    )


def flatten_with_typed_time(raw_events: DataFrame) -> DataFrame:
    """Flatten all rows and parse ``event_time`` as a timestamp. Malformed values become null."""
    return flatten_with_details(raw_events).select(
        "event_id",
        "event_type",
        "actor_id",
        "actor_login",
        "actor_display_login",
        "repo_id",
        "repo_name",
        "push_id",
        "num_commits",
        parse_instant(col("event_time")).alias("event_time"),
        col("is_public").alias("public"),
    )


def overview(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the silver columns with ``num_commits`` in place of ``commits``, for display and comparison."""
    with_counts = (
        events if "num_commits" in events.columns else with_commit_details(events)
    )
    return with_counts.select(
        *(name for name in SILVER_FIELDS if name != "commits"),
        "num_commits",
        *extra_columns,
    )


def preview(raw_events: DataFrame, count: int = 5) -> DataFrame:
    """Return the clean events with the smallest IDs as a deterministic sample.

    The ``count`` IDs are selected first and broadcast, so that only matching rows need to be cleaned.
    """
    sample_ids = (
        drop_null_event_time(flatten(raw_events))
        .select("event_id")
        .distinct()
        .orderBy("event_id")
        .limit(count)
    )
    sample_events = raw_events.join(
        broadcast(sample_ids), col("id").eqNullSafe(col("event_id")), "left_semi"
    )
    return overview(clean(sample_events)).orderBy("event_id").limit(count)


def _dedup_order(events: DataFrame) -> list[str]:
    """Return the deduplication sort columns, breaking ties by lineage if available, else by the remaining columns."""
    tiebreakers = (
        _LINEAGE_COLUMNS
        if set(_LINEAGE_COLUMNS) <= set(events.columns)
        else _TIEBREAK_COLUMNS
    )
    return [*_DEDUP_ORDER, *tiebreakers]
