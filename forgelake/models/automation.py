"""Supervised and unsupervised detection of automated accounts."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    concat,
    desc,
    floor,
    least,
    log,
    struct,
    to_date,
    when,
)

from forgelake.models import scoring
from forgelake.models.behaviour import FEATURES

# Event count at which an anomaly score is halved. Scores are shrunk because small samples can look anomalous by chance.
_HALF_EVIDENCE_EVENTS = 5


def with_labels_and_split(
    profiles: DataFrame, labels: DataFrame, test_from: date
) -> DataFrame:
    """Add ``is_automated`` and ``split`` columns to per-login profiles.

    The split is 'train' if labelled before ``test_from``, 'test' if labelled on or after it, and 'none' if unlabelled.
    """
    split = when(to_date("labelled_at") < test_from, "train").otherwise("test")
    valid_labels = labels.dropna(subset="is_automated")
    split_labels = valid_labels.select(
        col("login").alias("actor_login"), "is_automated", split.alias("split")
    )
    return profiles.join(split_labels, "actor_login", "left").fillna({"split": "none"})


def train_classifier(labelled_profiles: DataFrame) -> PipelineModel:
    """Fit the automation classifier on the 'train' split only."""
    return scoring.fit(
        labelled_profiles.filter(col("split") == "train"), FEATURES, "is_automated"
    )


def score_account_anomalies(profiles: DataFrame, account_col: str) -> DataFrame:
    """Compute an anomaly ``score`` for each account, with its most anomalous feature as the ``reason``.

    A feature's ``surprise`` is the negative log of its empirical tail probability, and the score sums these over all
    features (Li et al., "ECOD", 2022). The method requires neither labels nor feature scaling.
    """
    feature_values = profiles.unpivot(
        [account_col, "event_count"], list(FEATURES), "trait", "value"
    )
    feature_values = feature_values.withColumn("value", floor(100 * col("value") + 0.5))
    feature_window = Window.partitionBy("trait")
    left_tail, right_tail = (
        F.sum("count").over(feature_window.orderBy(order("value")))
        for order in (asc, desc)
    )
    tail_scores = (
        feature_values.groupBy("trait", "value")
        .count()
        .select(
            "trait",
            "value",
            log(
                F.sum("count").over(feature_window) / least(left_tail, right_tail)
            ).alias("surprise"),
            concat(
                when(left_tail < right_tail, "low ").otherwise("high "), "trait"
            ).alias("reason"),
        )
    )
    shrinkage = col("event_count") / (col("event_count") + _HALF_EVIDENCE_EVENTS)
    # Safe to broadcast: features are ratios or logs rounded to hundredths, so each has at most a few thousand values.
    return (
        feature_values.join(broadcast(tail_scores), ["trait", "value"])
        .groupBy(account_col, "event_count")
        .agg(
            F.round(shrinkage * F.sum("surprise"), 6).alias("score"),
            F.max(struct("surprise", "reason"))["reason"].alias("reason"),
        )
    )
