"""Forecast a week of hourly event volume per type."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    datediff,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from forgelake.functions.times import at_hour, hour_of_day
from forgelake.sources.scratch import snapshot

HORIZON_HOURS = 168
HALF_LIFE_DAYS = 28.0

# An event type's own seasonality outweighs the global seasonality once it has this many events in a seasonal bucket.
_PRIOR_EVENTS = 50
_SEASONAL_KEYS = ("is_weekend", "hour_of_day")


def forecast_week(
    timed_events: DataFrame, cutoff: date, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` volumes for the week from ``cutoff``, per event type seen before it.

    The forecast is the type's weighted mean volume by hour of day and weekday or weekend. It uses every earlier day
    with events, with weights that halve every ``half_life_days``. Spikes and outages are clipped first, rare types
    are shrunk towards the global seasonality, and the result is scaled to the type's level in the last week.
    """
    hourly = _hourly_grid(timed_events, cutoff)
    volume = col("volume")
    type_window = Window.partitionBy("event_type")
    seasonal_window = Window.partitionBy("event_type", *_SEASONAL_KEYS)

    # Downweight days with unusually low volume. They reflect misdated events or a broken feed, not normal traffic.
    is_history = col("offset") < 0
    day_volume = col("day_volume")
    weight = col("weight")
    hourly = hourly.withColumn("past", when(is_history, volume))
    hourly = hourly.withColumn(
        "day_volume", F.sum("past").over(Window.partitionBy("day")).cast("double")
    )
    daily_baseline = F.sum(day_volume**2).over(type_window) / F.sum(day_volume).over(
        type_window
    )
    decay = F.pow(
        0.5,
        datediff(F.max(when(is_history, col("day"))).over(type_window), "day")
        / half_life_days,
    )
    hourly = hourly.withColumn(
        "weight",
        when(is_history, decay * least(2 * day_volume / daily_baseline, lit(1.0)) ** 2),
    )
    frequency = coalesce(ceil(weight * 1_000), lit(0))
    hourly = hourly.withColumn(
        "typical", percentile("past", 0.5, frequency).over(seasonal_window)
    )
    median = col("typical")
    weighted_days = F.sum(weight).over(seasonal_window)
    tolerance = 3 * sqrt(median + 1) + median / 5
    clipped = when(
        col("past").isNotNull(),
        greatest(median - tolerance, least(median + tolerance, "past")),
    )
    hourly = hourly.withColumns(
        {
            "own": try_divide(
                F.sum(weight * clipped).over(seasonal_window), weighted_days
            ),
            "days": weighted_days,
        }
    )

    def sum_last_week(value: Column) -> Column:
        is_recent = col("past").isNotNull() & (col("offset") >= -HORIZON_HOURS)
        return (
            F.sum(when(is_recent, weight * value).otherwise(0)).over(type_window)
            + _PRIOR_EVENTS
        )

    hourly = hourly.withColumn(
        "growth", sum_last_week(clipped) / sum_last_week(col("own"))
    )

    # Only rows in the forecast horizon remain, so each window below spans one week or all types within one hour.
    horizon = hourly.filter(col("offset") >= 0).withColumn(
        "level", F.sum("own").over(type_window)
    )
    hour_window = Window.partitionBy("offset")
    pooled = try_divide(
        F.sum("own").over(hour_window) * col("level"), F.sum("level").over(hour_window)
    )
    correction = (col("own") * col("days") + _PRIOR_EVENTS) / (
        pooled * col("days") + _PRIOR_EVENTS
    )
    return horizon.select(
        "event_type",
        at_hour(lit(cutoff), col("offset")).alias("hour_start"),
        volume.alias("actual"),
        "week_before",
        F.round(coalesce(pooled * correction * col("growth"), lit(0.0)), 6).alias(
            "forecast"
        ),
    )


def forecast_errors(forecast: DataFrame) -> dict[str, Any]:
    """Return the RMSE of the forecast and of a seasonal naive baseline that repeats the previous week."""

    def compute_rmse(name: str) -> Column:
        return sqrt(avg((col(name) - col("actual")) ** 2)).alias(f"{name}_rmse")

    return (
        forecast.agg(compute_rmse("forecast"), compute_rmse("week_before"))
        .first()
        .asDict()
    )


def _hourly_grid(timed_events: DataFrame, cutoff: date) -> DataFrame:
    """Return zero-filled hourly ``volume`` per known type, for the forecast week and each earlier day with events."""
    offset = 24 * datediff("event_date", lit(cutoff)) + hour_of_day(col("event_at"))
    filtered_events = timed_events.filter(
        col("event_type").isNotNull() & (offset < HORIZON_HOURS)
    )
    # The collected set of days and each type's map of hourly counts are bounded by the date range.
    day_offset = floor(col("offset") / 24).cast("int")
    hourly_counts = snapshot(
        filtered_events.groupBy("event_type", offset.alias("offset")).count(),
        days=collect_set(day_offset),
    )
    volumes_by_type = (
        hourly_counts.rows.groupBy("event_type")
        .agg(
            map_from_entries(collect_list(struct("offset", "count"))).alias("volumes"),
            F.min("offset").alias("earliest"),
        )
        .filter(col("earliest") < 0)
    )

    def get_lagged_volume(lag_hours: int) -> Column:
        return coalesce(try_element_at("volumes", col("offset") - lag_hours), lit(0))

    day = date_add(lit(cutoff), day_offset)
    day_offsets = lit(
        sorted({*hourly_counts.figures["days"], *range(HORIZON_HOURS // 24)})
    )
    hour_offsets = flatten(
        transform(day_offsets, lambda d: sequence(24 * d, 24 * d + 23))
    )
    return volumes_by_type.withColumn("offset", explode(hour_offsets)).select(
        "event_type",
        "offset",
        day.alias("day"),
        (weekday(day) >= 5).alias("is_weekend"),
        pmod("offset", lit(24)).alias("hour_of_day"),
        get_lagged_volume(0).alias("volume"),
        get_lagged_volume(HORIZON_HOURS).alias("week_before"),
    )
