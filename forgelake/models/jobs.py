"""Jobs that train, apply and evaluate models. Reports are written to the lake's ``ops/reports``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from forgelake.models import automation, forecast, retention, scoring, segments, topics
from forgelake.models.behaviour import behaviour_profiles
from forgelake.models.recommendations import Recommender
from forgelake.silver.loads import ACTIVITY_COLUMNS, load_events, load_timed_events
from forgelake.sources.inputs import read_input
from forgelake.sources.lake import Lake
from forgelake.sources.scratch import materialize
from forgelake.sources.tables import Table

# Events from this day on are held out of training and used for evaluation.
HOLDOUT_START = date(2025, 2, 5)


def automation_classifier(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    test_from: date = date(2025, 3, 1),
) -> DataFrame:
    """Train an automation classifier on labelled logins and score all accounts, so that rankings can exclude bots."""
    lake = lake or Lake.fresh(spark)
    profiles = behaviour_profiles(
        load_timed_events(spark, data_dir, lake), "actor_login"
    )
    labelled = materialize(
        automation.with_labels_and_split(
            profiles, read_input(spark, data_dir, "login_labels"), test_from
        )
    )
    model = automation.train_classifier(labelled)
    scoring.save_model(model, lake.models / "automation")

    scored = scoring.with_probability(labelled, model, "score")
    test_set = scored.filter(col("split") == "test")
    lake.report(
        "automation_classifier", scoring.quality(test_set, "score", "is_automated")
    )
    return scored.select("actor_login", "event_count", "split", "score")


def unusual_actors(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute a behavioural anomaly score for each account, sorted highest first."""
    profiles = materialize(
        behaviour_profiles(load_timed_events(spark, data_dir, lake), "actor_id")
    )
    table = Table((lake or Lake.fresh(spark)).gold / "unusual_actors")
    return table.write(
        automation.score_account_anomalies(profiles, "actor_id")
    ).orderBy(desc("score"), "actor_id")


def actor_return_model(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Predict which known actors will be active in the week starting at the cutoff."""
    lake = lake or Lake.fresh(spark)
    activity = materialize(
        retention.daily_activity(load_timed_events(spark, data_dir, lake, "actor_id"))
    )
    model = retention.train_return_model(activity, cutoff)
    scoring.save_model(model, lake.models / "actor_return")

    scored = scoring.with_probability(
        retention.actor_features_as_of(activity, cutoff), model, "probability"
    )
    predictions = Table(lake.gold / "actor_return").write(
        scored.drop(*retention.FEATURES)
    )
    lake.report(
        "actor_return_model", scoring.quality(predictions, "probability", "returned")
    )
    return predictions


def repo_recommendations(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Recommend ten repositories per actor, excluding those the actor interacted with before the cutoff."""
    lake = lake or Lake.fresh(spark)
    is_history = col("event_date") < cutoff
    recommender = Recommender(
        load_timed_events(spark, data_dir, lake).filter(is_history)
    )
    recommendations = Table(lake.gold / "repo_recommendations").write(
        recommender.recommend()
    )
    holdout_events = load_timed_events(
        spark, data_dir, lake, "actor_id", "repo_id"
    ).filter(~is_history)
    lake.report(
        "repo_recommendations", recommender.evaluate(recommendations, holdout_events)
    )
    return recommendations


def actor_segments(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    count: int = segments.SEGMENTS,
) -> DataFrame:
    """Cluster active actors into behavioural segments by their event type distribution."""
    segmented = segments.with_segments(
        segments.compute_event_type_shares(
            load_events(spark, data_dir, lake, *ACTIVITY_COLUMNS)
        ),
        count,
    )
    Table((lake or Lake.fresh(spark)).gold / "segment_centres").write(
        segments.describe_segments(segmented)
    )
    return segmented.select("actor_id", "event_count", "segment")


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cutoff: date = HOLDOUT_START,
    half_life_days: float = forecast.HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast the hourly event volume per type for the week starting at the cutoff, for capacity planning."""
    lake = lake or Lake.fresh(spark)
    predictions = forecast.forecast_week(
        load_timed_events(spark, data_dir, lake, "event_type"), cutoff, half_life_days
    )
    saved_predictions = Table(lake.gold / "hourly_volume_forecast").write(predictions)
    lake.report("hourly_volume_forecast", forecast.forecast_errors(saved_predictions))
    return saved_predictions


def commit_message_topics(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    count: int = topics.TOPICS,
) -> DataFrame:
    """Train a topic model on commit messages and assign each repository its dominant topic."""
    lake = lake or Lake.fresh(spark)
    counts = materialize(topics.word_counts(load_events(spark, data_dir, lake)))
    if counts.isEmpty():
        return spark.createDataFrame([], topics.REPO_TOPIC_SCHEMA)
    documents = topics.build_document_vectors(counts)
    model = topics.train_topics(documents, count)
    scoring.save_model(model, lake.models / "commit_topics")

    topic_terms = Table(lake.gold / "commit_topics").write(
        topics.describe_topics(model, counts)
    )
    assignments = topics.repo_topics(documents, model)
    # Use a left join: an inner join would add a filter on the topic column, causing inference to run twice.
    with_terms = assignments.join(topic_terms, "topic", "left").select(
        *assignments.columns, "topic_terms"
    )
    return Table(lake.gold / "repo_topics").write(with_terms)
