"""Fact and dimension tables built from clean events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    col,
    count,
    desc,
    lower,
    posexplode,
    struct,
)

from forgelake.operators.ranking import first_per_key
from forgelake.sources.schemas import PUSH

# The columns of the event fact table.
FACT_COLUMNS = (
    "event_id",
    "event_time",
    "event_type",
    "repo_id",
    "actor_id",
    "push_id",
)


def fact_events(events: DataFrame) -> DataFrame:
    """Return one narrow row per event, with foreign keys to the actor and repository dimensions."""
    return events.select(*FACT_COLUMNS)


def dim_actor(events: DataFrame) -> DataFrame:
    """Return one row per ``actor_id``, including null, with the logins from its latest event."""
    return get_latest_attributes(
        events, "actor_id", "actor_login", "actor_display_login"
    )


def dim_repo(events: DataFrame) -> DataFrame:
    """Return one row per ``repo_id``, including null, with the name from its latest event."""
    return get_latest_attributes(events, "repo_id", "repo_name")


def get_latest_attributes(
    events: DataFrame, key_column: str, *attributes: str
) -> DataFrame:
    """Return the attributes from each key's latest event (by time, then ID), even if they are null."""
    return first_per_key(
        events, [key_column], [desc("event_time"), desc("event_id")]
    ).select(key_column, *attributes)


def fact_commits(timed_events: DataFrame) -> DataFrame:
    """Return one row per repository and commit SHA, with its earliest push and the number of pushes containing it."""
    commits = arrays_zip("commit_shas", "commit_authors", "commit_subjects")
    is_first_in_push = ~col("has_repeats") | (
        array_position("commit_shas", col("sha")) == col("position") + 1
    )
    pushed_commits = (
        timed_events.filter((col("event_type") == PUSH) & col("repo_id").isNotNull())
        .withColumn(
            "has_repeats",
            array_size(array_distinct("commit_shas")) < array_size("commit_shas"),
        )
        .select("*", posexplode(commits).alias("position", "commit"))
        .withColumns(
            {
                "sha": col("commit.commit_shas"),
                "pushed_at": col("event_at"),
                "author_email": lower("commit.commit_authors.email"),
                "subject": col("commit.commit_subjects"),
            }
        )
        .filter(col("sha").isNotNull() & is_first_in_push)
    )
    earliest_push = F.min(
        struct("pushed_at", "event_id", "actor_id", "author_email", "subject")
    )
    return (
        pushed_commits.groupBy("repo_id", "sha")
        .agg(earliest_push.alias("earliest"), count("*").alias("push_count"))
        .select("repo_id", "sha", "earliest.*", "push_count")
        .select(
            "repo_id",
            "sha",
            "event_id",
            "actor_id",
            "pushed_at",
            "author_email",
            "subject",
            "push_count",
        )
    )
