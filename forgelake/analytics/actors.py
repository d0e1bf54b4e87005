"""Actor activity metrics over time. Every function takes cleaned events with ``event_at`` and ``event_date``.

A single bot can account for a large share of all events. To limit skew, per-actor windows never run over the full
event history, only over days, weeks or time buckets, or over one actor-day at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from forgelake.functions.times import DAY, HOUR, seconds_between, week_start
from forgelake.operators.intervals import assign_session_numbers, time_bucket
from forgelake.operators.joins import lookup
from forgelake.operators.sequences import with_previous
from forgelake.sources.scratch import materialize

SESSION_TIMEOUT_SECONDS = 1_800


def sessionize_events(
    events: DataFrame, gap_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Aggregate each actor's events into sessions. A session ends after more than ``gap_seconds`` of inactivity."""
    bucketed_activity = materialize(
        _filter_known_actors(events)
        .groupBy("actor_id", time_bucket(col("event_at"), gap_seconds), "repo_id")
        .agg(
            F.min("event_at").alias("started_at"),
            F.max("event_at").alias("ended_at"),
            count("*").alias("event_count"),
            F.sum(coalesce("num_commits", lit(0))).alias("commit_count"),
        )
    )
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    event_count, commit_count = (
        F.sum(name).alias(name) for name in ("event_count", "commit_count")
    )
    session_buckets = assign_session_numbers(
        bucketed_activity.groupBy("actor_id", "slot").agg(*time_bounds),
        "actor_id",
        gap_seconds,
    )
    return (
        lookup(
            bucketed_activity,
            session_buckets.select("actor_id", "slot", "session_no"),
            ["actor_id", "slot"],
        )
        .groupBy("actor_id", "session_no")
        .agg(
            *time_bounds,
            event_count,
            count_distinct("repo_id").alias("repo_count"),
            commit_count,
        )
    )


def compute_activity_streaks(events: DataFrame) -> DataFrame:
    """Compute each actor's active days, number of consecutive-day streaks and longest streak (earliest on ties)."""
    active_days = (
        _filter_known_actors(events).select("actor_id", "event_date").distinct()
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_key = date_sub(
        "event_date",
        row_number().over(Window.partitionBy("actor_id").orderBy("event_date")),
    )
    return (
        active_days.withColumn("run", streak_key)
        .groupBy("actor_id", "run")
        .agg(count("*").alias("days"), F.min("event_date").alias("start"))
        .groupBy("actor_id")
        .agg(
            F.sum("days").alias("active_days"),
            count("*").alias("streak_count"),
            F.max("days").alias("longest_days"),
            min_by("start", struct(-col("days"), "start")).alias("streak_start"),
        )
        .withColumn(
            "streak_end",
            date_add("streak_start", (col("longest_days") - 1).cast("int")),
        )
    )


def compute_peak_rate(events: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Compute each actor's peak event count in a sliding window of ``window_seconds``, and when it first occurred."""
    block_seconds = max(DAY, window_seconds)
    second = col("second")
    source_block = floor(second / block_seconds)
    last_block = floor((second + window_seconds - 1) / block_seconds)
    # Replicate rows near the end of a block into the next one, so each block can be evaluated independently.
    blocks = (
        _filter_known_actors(events)
        .groupBy("actor_id", unix_seconds("event_at").alias("second"))
        .agg(count("*").alias("events"))
        .withColumn("block", explode(sequence(source_block, last_block)))
    )

    def running_total(offset: int) -> Column:
        block_window = Window.partitionBy("actor_id", "block").orderBy("second")
        return coalesce(
            F.sum("events").over(
                block_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            lit(0),
        )

    # Subtracting two running totals is O(1) per row, whereas a sliding frame would be re-aggregated for every row.
    return (
        blocks.withColumn(
            "in_stretch", running_total(0) - running_total(-window_seconds)
        )
        .filter(col("block") == source_block)
        .groupBy("actor_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.max("in_stretch").alias("peak_events"),
            timestamp_seconds(min_by(second, struct(-col("in_stretch"), second))).alias(
                "peak_at"
            ),
        )
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute the count, probability and mean gap of transitions between an actor's consecutive event types."""
    valid_events = events.select(
        "actor_id", "event_at", "event_id", "event_type"
    ).dropna(subset=["actor_id", "event_type"])
    gap = seconds_between("previous.event_at", "event_at")
    transition_counts = (
        with_previous(
            valid_events,
            ["actor_id"],
            ["event_at", "event_id"],
            ["event_type", "event_at"],
        )
        .filter(col("previous").isNotNull())
        .groupBy(
            col("previous.event_type").alias("from_type"),
            col("event_type").alias("to_type"),
        )
        .agg(count("*").alias("transitions"), avg(gap).alias("mean_gap_seconds"))
    )
    probability = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_type")
    )
    return transition_counts.select(
        "from_type",
        "to_type",
        "transitions",
        probability.alias("probability"),
        "mean_gap_seconds",
    )


def count_rolling_active_actors(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day with events, count new actors and the exact number of distinct actors in each trailing window.

    An active day counts its actor towards the following days, except those already covered by the actor's previous
    active day. Only the gap since that day matters, so actors are pre-aggregated by day and gap.
    """
    max_window_days = max(window_days)
    gap_days = datediff(
        "event_date",
        lag("event_date").over(Window.partitionBy("actor_id").orderBy("event_date")),
    )
    counts_by_gap = (
        _filter_known_actors(events)
        .select("actor_id", "event_date")
        .distinct()
        .select(
            "event_date",
            least(gap_days, lit(max_window_days)).alias("pause"),
            gap_days.isNull().alias("is_new"),
        )
        .groupBy("event_date", "pause", "is_new")
        .agg(count("*").alias("actors"))
    )
    days_ahead = col("days_ahead")

    def count_actors_if(condition: Column) -> Column:
        return F.sum(when(condition, col("actors")).otherwise(0))

    def count_active_actors(days: int) -> Column:
        return count_actors_if(
            (days_ahead < days) & (days_ahead + col("pause") >= days)
        ).alias(f"active_{days}d")

    return (
        counts_by_gap.withColumn(
            "days_ahead", explode(sequence(lit(0), lit(max_window_days - 1)))
        )
        .groupBy(date_add("event_date", days_ahead).alias("event_date"))
        .agg(
            *(count_active_actors(days) for days in window_days),
            count_actors_if((days_ahead == 0) & col("is_new")).alias("new_actors"),
            bool_or(days_ahead == 0).alias("has_events"),
        )
        .filter("has_events")
        .drop("has_events")
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of actors, grouped by the week they were first seen."""
    active_weeks = (
        _filter_known_actors(events)
        .select("actor_id", week_start(col("event_date")).alias("week"))
        .distinct()
    )
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("actor_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(count("*").alias("active_actors"))
        # Every member is active in the cohort's first week, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_actors").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_actors") / col("cohort_size"))
    )


def _filter_known_actors(events: DataFrame) -> DataFrame:
    return events.filter(col("actor_id").isNotNull())
