"""The six standard summaries of clean events.

Clean events have unique ids, so a plain count of ids equals their distinct count and avoids a second shuffle.
Existing dashboards depend on the column names ``fecha``, ``total_eventos`` and ``promedio_commits``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc, mean, when

from forgelake.functions.times import leading_date
from forgelake.operators.ranking import top
from forgelake.sources.schemas import PUSH

TOTAL_COLUMN = "total_eventos"
LEADERBOARD_SIZE = 10


def with_fecha(events: DataFrame) -> DataFrame:
    """Add ``fecha``, the date prefix of ``event_time``, or null if that is not a valid date."""
    return events.withColumn("fecha", leading_date(col("event_time")))


def ranking_order(key: str) -> list[Column]:
    """Return the sort order for all rankings: event count descending, then ``key`` ascending with nulls last."""
    return [desc(TOTAL_COLUMN), asc_nulls_last(key)]


def events_per_day(events: DataFrame) -> DataFrame:
    """Count events per calendar day. Events without a valid date are grouped under null, so totals reconcile."""
    return _count_by_key(with_fecha(events), "fecha", counted="*")


def events_per_type(events: DataFrame) -> DataFrame:
    """Count events with a non-null id per exact event type."""
    return _count_by_key(events, "event_type", counted="event_id")


def events_by_visibility(events: DataFrame) -> DataFrame:
    """Count events by visibility: public, private or unknown."""
    return _count_by_key(events, "is_public", counted="*")


def top_actors(events: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top logins by non-null event id count. A renamed actor is counted separately per login."""
    return top(
        _count_by_key(events, "actor_login", counted="event_id"),
        ranking_order("actor_login"),
        size,
    )


def top_repos(events: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top repositories by non-null event id count. A renamed repository is counted separately per name."""
    return top(
        _count_by_key(events, "repo_name", counted="event_id"),
        ranking_order("repo_name"),
        size,
    )


def avg_commits_per_push(events: DataFrame) -> DataFrame:
    """Compute the mean number of commits per push. Null commit lists are excluded; empty lists count as 0."""
    push_size = when(col("event_type") == PUSH, col("num_commits"))
    return events.select(mean(push_size).alias("promedio_commits"))


def _count_by_key(events: DataFrame, key: str, counted: str) -> DataFrame:
    return events.groupBy(key).agg(count(counted).alias(TOTAL_COLUMN))


SUMMARIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "events_per_day": events_per_day,
    "events_per_type": events_per_type,
    "top_actors": top_actors,
    "top_repos": top_repos,
    "avg_commits_per_push": avg_commits_per_push,
    "events_by_visibility": events_by_visibility,
}
