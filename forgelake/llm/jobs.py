"""Jobs that each run one corpus operator over a full table and return per-row results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from forgelake.llm import bpe, settings
from forgelake.llm.chat_format import ChatTemplate, format_chats
from forgelake.llm.chat_layouts import collect_turns
from forgelake.llm.embedding_dedup import find_near_duplicate_vectors
from forgelake.llm.exact_dedup import find_duplicates
from forgelake.llm.expressions import word_count
from forgelake.llm.language_id import (
    DOCUMENTS_PER_LANGUAGE,
    fit_language_model,
    detect_language,
)
from forgelake.llm.mixing import plan_mix
from forgelake.llm.secret_scan import PATTERNS, scan_secrets
from forgelake.llm.simhash import find_near_duplicates
from forgelake.llm.substring_dedup import remove_duplicate_spans
from forgelake.llm.url_filter import apply_url_rules, create_rule_table
from forgelake.llm.vocabulary import Vocabulary
from forgelake.sources.inputs import input_path

_FOLDS = 5


def chat_records(
    spark: SparkSession, data_dir: str, pattern: str = "*.jsonl"
) -> DataFrame:
    """Format JSONL records from the matching files, in any mix of layouts, as training text with a loss mask."""
    lines = spark.read.text(data_dir, pathGlobFilter=pattern, recursiveFileLookup=True)
    return format_chats(
        lines.select("_metadata.file_path", col("value").alias("record")), ["file_path"]
    )


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a table of turns as training text with a loss mask, splitting long conversations into parts."""
    conversations = collect_turns(_read_table(spark, data_dir, "conversations"))
    return conversations.withColumn(
        "turns", ChatTemplate().render(col("turns"))
    ).select("conv_id", "part", "turns.*")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and digests of both results."""
    documents = _read_table(spark, data_dir, "documents")
    encoder = bpe.build_encoder(
        documents, Vocabulary(vocabulary or settings.vocabulary_path())
    )
    return bpe.encode(documents, encoder, packed=True, round_trip=True).select(
        "doc_id", *bpe.round_trip_digests()
    )


def url_filter(
    spark: SparkSession, data_dir: str, rules: str | None = None
) -> DataFrame:
    """Allow or block each page by URL, using the default rules or those in a Parquet table."""
    rules_df = (
        spark.read.parquet(rules)
        if rules
        else create_rule_table(spark, settings.URL_RULES)
    )
    return apply_url_rules(_read_table(spark, data_dir, "pages"), rules_df)


def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.95, recall: float = 0.99
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity, and mark one per group as kept."""
    return find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), threshold, recall
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of those matching a known pattern."""
    known_kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def simhash_dedup(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = settings.SHINGLE_WORDS,
    max_distance: int = settings.MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents by SimHash Hamming distance, and mark one per group as kept."""
    return find_near_duplicates(
        _read_table(spark, data_dir, "documents"), shingle_words, max_distance
    ).withColumns(
        {
            "fingerprint": lpad(lower(F.hex("fingerprint")), 16, "0"),
            "kept": expr("doc_id <=> component_id"),
        }
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that already appear in an earlier document, and report their offsets."""
    deduplicated_df = remove_duplicate_spans(_read_table(spark, data_dir, "documents"))
    zero = lit(0).cast("long")
    return deduplicated_df.select(
        "doc_id",
        (size("removed") > 0).alias("has_repeats"),
        aggregate("removed.words", zero, lambda total, words: total + words).alias(
            "removed_words"
        ),
        aggregate(
            "removed", zero, lambda total, span: total + span["end"] - span["start"]
        ).alias("removed_chars"),
        "removed",
        "text",
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, keep: str = settings.DEDUP_KEEP_POLICY
) -> DataFrame:
    """Group documents with identical text, and mark the one with the largest or smallest id as kept."""
    return find_duplicates(_read_table(spark, data_dir, "documents"), keep=keep)


def language_id(
    spark: SparkSession,
    data_dir: str,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> DataFrame:
    """Predict each document's language, holding a fifth of the documents out of training to measure accuracy."""
    documents = _read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(0)
    model = fit_language_model(documents.filter(~held_out), documents_per_language)
    predictions = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        detect_language("text", model).alias("found"),
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = settings.SOURCE_WEIGHTS,
    budget_share: float = settings.BUDGET_SHARE,
    max_epochs: int = settings.MAX_EPOCHS,
) -> DataFrame:
    """Mix document sources by weight, and report how many words each document contributes."""
    documents = _read_table(spark, data_dir, "documents")
    return plan_mix(
        documents, word_count("text"), weights, budget_share, max_epochs
    ).report()


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table))
