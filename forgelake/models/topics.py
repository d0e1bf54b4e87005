"""Topic modelling of commit messages with latent Dirichlet allocation (LDA), treating each repository as one document.

Words are hashed into a fixed number of buckets (``slot``), so no word is dropped and the full vocabulary is never
collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_repeat,
    array_sort,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    lit,
    log2,
    lower,
    regexp_extract_all,
    split,
    struct,
)

from forgelake.models.topic_training import fit_topics
from forgelake.operators.ranking import first_per_key, top_per_key
from forgelake.session import task_count
from forgelake.sources.schemas import PUSH
from forgelake.sources.scratch import materialize

TOPICS = 10
HASH_BUCKETS = 1 << 15
TERMS_PER_TOPIC = 8

REPO_TOPIC_SCHEMA = "repo_id bigint, word_count bigint, topic int, topic_share double, topic_terms string"

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}\p{N}]+"

# Iterations of online variational Bayes (Hoffman, Blei and Bach, 2010). Each uses a sample the size of the corpus.
_TRAINING_STEPS = 15

_BUCKET_EXPR = f"CAST(pmod(xxhash64(word), {HASH_BUCKETS}) AS string)"


def word_counts(events: DataFrame) -> DataFrame:
    """For each repository and word, count the distinct commits that contain the word anywhere in their message."""
    commits = (
        events.filter((col("event_type") == PUSH) & col("repo_id").isNotNull())
        .select(
            "repo_id",
            inline(arrays_zip("commit_shas", "commit_messages")).alias(
                "sha", "message"
            ),
        )
        .distinct()
    )
    words = array_distinct(regexp_extract_all(lower("message"), lit(_WORD_PATTERN), 0))
    return (
        commits.select("repo_id", explode(words).alias("word"))
        .filter(~col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .groupBy("repo_id", "word")
        .agg(count("*").alias("commits"))
    )


def build_document_vectors(counts: DataFrame) -> DataFrame:
    """Materialize a hashed bag of words per repository, repartitioned evenly because inference costs far more than I/O.

    Counts are log-scaled. This stops one very large repository from dominating every topic, and limits document
    length to a small multiple of the number of hash buckets.
    """
    repeated_buckets = array_repeat("slot", (1 + floor(log2("commits"))).cast("int"))
    documents = (
        counts.groupBy("repo_id", expr(_BUCKET_EXPR).alias("slot"))
        .agg(F.sum("commits").alias("commits"))
        .groupBy("repo_id")
        .agg(
            F.sum("commits").alias("word_count"),
            flatten(collect_list(repeated_buckets)).alias("slots"),
        )
    )
    return (
        materialize(documents)
        .repartition(task_count(counts.sparkSession), "repo_id")
        .sortWithinPartitions("repo_id")
    )


def train_topics(documents: DataFrame, num_topics: int = TOPICS) -> PipelineModel:
    """Train the topic model on all documents, using the same procedure regardless of corpus size."""
    # Exclude empty hash buckets, because their prior mass would outweigh a small corpus.
    used_buckets = sorted(
        row[0] for row in documents.select(explode("slots")).distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        used_buckets, inputCol="slots", outputCol="features"
    )
    # Batches are large enough to allow a high learning rate.
    lda_model = fit_topics(
        vectorizer.transform(documents),
        num_topics,
        _TRAINING_STEPS,
        offset=1.0,
        decay=0.1,
        seed=1,
    )
    return PipelineModel([vectorizer, lda_model])


def describe_topics(
    model: PipelineModel, counts: DataFrame, num_terms: int = TERMS_PER_TOPIC
) -> DataFrame:
    """Return each ``topic`` with its ``topic_terms``: the words that are frequent in it and rare in other topics.

    Each hash bucket is represented by whichever of its words appears in the most repositories.
    """
    buckets = model.stages[0].vocabulary
    lda_model = model.stages[1]
    words = counts.groupBy("word").count().withColumn("slot", expr(_BUCKET_EXPR))
    weight = col("weight")
    term_weights = (
        lda_model.describeTopics(len(buckets))
        .select(
            "topic",
            inline(arrays_zip("termIndices", "termWeights")).alias("index", "weight"),
        )
        .withColumn("slot", get(_array_literal(buckets), "index"))
        .join(first_per_key(words, ["slot"], [desc("count"), "word"]), "slot")
        .withColumn(
            "relevance",
            weight * weight / F.sum(weight).over(Window.partitionBy("slot")),
        )
    )
    top_terms = top_per_key(
        term_weights, ["topic"], [desc("relevance"), "word"], num_terms
    )
    sorted_terms = array_sort(collect_list(struct("rank", "word")))["word"]
    return top_terms.groupBy("topic").agg(
        array_join(sorted_terms, " ").alias("topic_terms")
    )


def repo_topics(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each repository's dominant ``topic`` and that topic's share of the repository's words."""
    max_share = array_max("shares")
    return (
        model.transform(documents)
        .withColumn("shares", vector_to_array("topicDistribution"))
        .select(
            "repo_id",
            "word_count",
            (array_position("shares", max_share) - 1).cast("int").alias("topic"),
            F.round(max_share, 4).alias("topic_share"),
        )
    )


def _array_literal(values: list[str]) -> Column:
    """Build an array column from one string literal, which is much faster to send and plan than thousands of them."""
    return split(lit(" ".join(values)), " ")
