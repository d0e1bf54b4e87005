"""Cluster actors by their event type distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit

from forgelake.session import run_concurrently
from forgelake.sources.schemas import ISSUE, ISSUE_COMMENT, PULL_REQUEST, PUSH, STAR
from forgelake.sources.scratch import materialize

SEGMENTS = 5
MIN_EVENTS = 5

_TYPE_SHARES = {
    "push_share": PUSH,
    "star_share": STAR,
    "pull_request_share": PULL_REQUEST,
    "issue_share": ISSUE,
    "comment_share": ISSUE_COMMENT,
}
SHARES = (*_TYPE_SHARES, "other_share")

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def compute_event_type_shares(
    events: DataFrame, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Compute the :data:`SHARES` per non-null actor, excluding those with too few events for reliable shares."""
    total = F.count("*")
    counts = [
        count_if(col("event_type") == event_type)
        for event_type in _TYPE_SHARES.values()
    ]
    shares = [
        (count / total).alias(name)
        for name, count in zip(SHARES, [*counts, total - sum(counts)])
    ]
    return (
        events.dropna(subset="actor_id")
        .groupBy("actor_id")
        .agg(total.alias("event_count"), *shares)
        .filter(col("event_count") >= min_events)
    )


def with_segments(actor_shares: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Add a ``segment`` column with the index of the nearest k-means centroid.

    There are fewer than ``num_segments`` segments only if there are fewer distinct feature vectors.
    """
    actor_shares = materialize(actor_shares)
    num_segments = actor_shares.select(*SHARES).distinct().limit(num_segments).count()
    if num_segments < 2:
        return actor_shares.withColumn("segment", lit(0))
    vectors = actor_shares.withColumn("features", array_to_vector(array(*SHARES)))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        actor_shares.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(vectors).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's actor count and centroid (the mean shares of its members)."""
    centroid = [avg(name).alias(name) for name in SHARES]
    return segmented.groupBy("segment").agg(
        F.count("*").alias("actor_count"), *centroid
    )
