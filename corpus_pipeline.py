"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last return
full document rows. Each result is written to Parquet and read back, so upstream stages are never recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.llm import bpe, settings
from forgelake.llm.exact_dedup import deduplicate_documents
from forgelake.llm.expressions import word_count
from forgelake.llm.language_id import fit_language_model, filter_by_language
from forgelake.llm.mixing import plan_mix
from forgelake.llm.simhash import deduplicate_by_simhash
from forgelake.llm.vocabulary import Vocabulary
from forgelake.sources.inputs import input_path
from forgelake.sources.scratch import snapshot


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the labelled languages and drop texts that are null, have no letters or match no language."""
    return filter_by_language(docs, fit_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null and empty texts are treated as equal."""
    return deduplicate_documents(docs, keep=settings.DEDUP_KEEP_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per cluster. Texts with no words form one cluster."""
    return deduplicate_by_simhash(
        docs, settings.SHINGLE_WORDS, settings.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the source mix. Texts with no words are excluded."""
    mix = plan_mix(
        docs,
        word_count("text"),
        settings.SOURCE_WEIGHTS,
        settings.BUDGET_SHARE,
        settings.MAX_EPOCHS,
    )
    return mix.rows()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row into packed ``token_ids`` (none for null text), with digests of the ids and decoded text."""
    encoder = bpe.build_encoder(docs, Vocabulary(settings.vocabulary_path()))
    encoded = bpe.encode(docs, encoder, packed=True, round_trip=True)
    return encoded.select("doc_id", *bpe.round_trip_digests(), "token_ids")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the latest stage's snapshot is kept in scratch space."""
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    current_snapshot = None
    for _, stage in STAGES:
        previous_snapshot = current_snapshot
        current_snapshot = snapshot(stage(spark, docs, sf_dir))
        docs = current_snapshot.rows
        if previous_snapshot:
            previous_snapshot.discard()
    return docs
