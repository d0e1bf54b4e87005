"""Train, save, apply and evaluate probabilistic binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, exp, lit, try_divide

from forgelake.session import session_defaults
from forgelake.sources.locations import Location

_PRIOR_WEIGHT = 0.01


def fit(df: DataFrame, feature_cols: Sequence[str], label_col: str) -> PipelineModel:
    """Fit a regularised logistic regression that predicts the boolean ``label_col`` from numeric, non-null features."""
    weighted = df.select(
        *feature_cols,
        col(label_col).cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    # Add a low-weight row per class as a weak prior, so the model is defined even for empty or single-class input.
    classes = df.sparkSession.range(2, numPartitions=1)
    prior = classes.select(*(lit(0.0) for _ in feature_cols), "id", lit(_PRIOR_WEIGHT))
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(weighted.union(prior))


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the positive-class probability, using column expressions to avoid building a vector per row.

    The result is rounded to mask floating-point differences caused by aggregation order during training.
    """
    assembler, regression = model.stages
    weights = zip(assembler.getInputCols(), regression.coefficients)
    terms = (float(weight) * col(feature) for feature, weight in weights)
    return df.withColumn(
        output_col, F.round(1 / (1 + exp(-sum(terms, lit(regression.intercept)))), 6)
    )


def save_model(model: PipelineModel, location: Location) -> None:
    """Save a fitted model, overwriting any existing one."""
    with session_defaults(location.spark, location.options):
        model.write().overwrite().save(location.path)


def load_model(location: Location) -> PipelineModel:
    """Load a saved model to score new rows without retraining."""
    with session_defaults(location.spark, location.options):
        return PipelineModel.load(location.path)


def quality(scored: DataFrame, probability_col: str, label_col: str) -> dict[str, Any]:
    """Return the row count per class and the ROC AUC, which is null unless both classes are present."""
    # Binning the probabilities limits the unpartitioned window to at most 10,001 rows.
    bins = scored.groupBy(F.round(probability_col, 4).alias("level")).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - col("negatives") / 2
    )
    positives, negatives = (
        coalesce(F.sum(name), lit(0)) for name in ("positives", "negatives")
    )
    auc = try_divide(
        try_divide(F.sum(col("positives") * col("outranked")), positives), negatives
    )
    metrics = bins.withColumn("outranked", negatives_below).agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("auc")
    )
    return metrics.first().asDict()
