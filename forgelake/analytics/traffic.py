"""Site-wide traffic metrics: activity by hour of week, volume anomalies and push sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from forgelake.functions.text import is_bot
from forgelake.functions.times import at_hour, hour_of_day
from forgelake.sources.schemas import PUSH

BASELINE_DAYS = 7
ANOMALY_Z_SCORE = 3.0


def compute_hour_of_week_activity(timed_events: DataFrame) -> DataFrame:
    """Count events and distinct actors per UTC weekday (1 is Monday) and hour, split by ``is_bot``."""
    return (
        timed_events.groupBy(
            is_bot(col("actor_login")).alias("is_bot"),
            (weekday("event_date") + 1).alias("weekday"),
            hour_of_day(col("event_at")).alias("hour_of_day"),
        )
        .agg(
            count("*").alias("event_count"),
            count_distinct("actor_id").alias("actor_count"),
        )
        .withColumn(
            "share",
            col("event_count")
            / F.sum("event_count").over(Window.partitionBy("is_bot")),
        )
    )


def detect_volume_anomalies(
    timed_events: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    z_limit: float = ANOMALY_Z_SCORE,
) -> DataFrame:
    """Flag anomalous hourly event counts by z-score against the same hour on the preceding ``baseline_days`` days.

    Only days with events are included. Their empty hours count as 0 so that outages are detected. The baseline is
    null unless every day in the baseline window had events.
    """
    hourly_counts = (
        timed_events.groupBy("event_date", hour_of_day(col("event_at")).alias("hour"))
        .count()
        .groupBy("event_date")
        .agg(map_from_entries(collect_list(struct("hour", "count"))).alias("per_hour"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select(
            "event_date",
            "hour",
            coalesce(try_element_at("per_hour", "hour"), lit(0)).alias("event_count"),
        )
    )
    volume = col("event_count")
    baseline = (
        Window.partitionBy("hour")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    expected = when(
        count(volume).over(baseline) == baseline_days, avg(volume).over(baseline)
    )
    has_variance = F.min(volume).over(baseline) < F.max(volume).over(baseline)
    return hourly_counts.select(
        at_hour(col("event_date"), col("hour")).alias("hour_start"),
        volume,
        expected.alias("expected"),
        when(
            has_variance, (volume - expected) / stddev_samp(volume).over(baseline)
        ).alias("z_score"),
    ).withColumn(
        "is_anomaly", coalesce(F.round(F.abs("z_score"), 6) > z_limit, lit(False))
    )


def compute_push_size_distribution(timed_events: DataFrame) -> DataFrame:
    """Compute the daily mean, maximum and exact percentiles of commits per push from a histogram of push sizes."""
    size = col("num_commits")
    pushes = col("count")
    per_day = Window.partitionBy("event_date")
    histogram = (
        timed_events.filter((col("event_type") == PUSH) & size.isNotNull())
        .groupBy("event_date", "num_commits")
        .count()
        .withColumns(
            {
                "no_larger": F.sum(pushes).over(per_day.orderBy(size)),
                "total": F.sum(pushes).over(per_day),
            }
        )
    )
    percentiles = [
        F.min(when(100 * col("no_larger") >= percent * col("total"), size)).alias(
            f"p{percent}"
        )
        for percent in (50, 90, 99)
    ]
    return histogram.groupBy("event_date").agg(
        F.sum(pushes).alias("push_count"),
        F.sum(when(size == 0, pushes).otherwise(0)).alias("empty_pushes"),
        (F.sum(pushes * size) / F.sum(pushes)).alias("mean_commits"),
        *percentiles,
        F.max(size).alias("max_commits"),
    )
