"""Predict which known actors will be active in the coming week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    log1p,
    when,
)

from forgelake.models import scoring

HORIZON_DAYS = 7
FEATURES = (
    "days_last_week",
    "days_last_fortnight",
    "days_last_month",
    "events_last_month",
    "absence",
    "tenure",
)

# A fixed lookback window keeps features comparable regardless of how much history is available.
_MONTH_DAYS = 28


def daily_activity(timed_events: DataFrame) -> DataFrame:
    """Count ``events`` per actor and active day, ignoring rows with a null ``actor_id``."""
    return (
        timed_events.dropna(subset="actor_id")
        .groupBy("actor_id", "event_date")
        .agg(count("*").alias("events"))
    )


def actor_features_as_of(activity: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features for actors seen before ``cutoff``, with a ``returned`` label for the next week."""
    age_days = datediff(lit(cutoff), "event_date")
    capped_age_days = when(age_days > 0, least(age_days, lit(_MONTH_DAYS)))
    features = {
        "days_last_week": count_if(age_days.between(1, 7)),
        "days_last_fortnight": count_if(age_days.between(1, 14)),
        "days_last_month": count_if(age_days.between(1, _MONTH_DAYS)),
        "events_last_month": F.sum(
            when(age_days.between(1, _MONTH_DAYS), col("events")).otherwise(0)
        ),
        "absence": F.min(capped_age_days),
        "tenure": F.max(capped_age_days),
    }
    return (
        activity.groupBy("actor_id")
        .agg(
            F.sum(when(age_days > 0, col("events"))).alias("history_events"),
            bool_or(age_days.between(1 - HORIZON_DAYS, 0)).alias("returned"),
            *(log1p(features[name]).alias(name) for name in FEATURES),
        )
        .filter(col("history_events").isNotNull())
    )


def train_return_model(activity: DataFrame, cutoff: date) -> PipelineModel:
    """Train the retention model on labels from the week before ``cutoff``. No data on or after ``cutoff`` is used."""
    return scoring.fit(
        actor_features_as_of(activity, cutoff - timedelta(HORIZON_DAYS)),
        FEATURES,
        "returned",
    )
