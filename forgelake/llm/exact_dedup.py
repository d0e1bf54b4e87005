"""Sort-based exact deduplication using only DataFrame operations.

Texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates adjacent, and each text is
compared in full with the previous one. Equality is never decided by a hash.

The range key combines a text's leading bytes, a hash of the full text and a hash of its id. This keeps boundaries short
and avoids skew by spreading a common prefix or a large duplicate group over as many ranges as needed. A run of
duplicates at a boundary retains one copy of its text, which is later used to merge runs across ranges.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    lag,
    lit,
    lower,
    regexp_replace,
    row_number,
    sha2,
    struct,
    substring,
    trim,
    unhex,
    when,
    xxhash64,
)

from forgelake.llm.ranges import RANGE_COLUMN, RangePartitioner
from forgelake.llm.survivors import deduplicate_by_group
from forgelake.sources.scratch import materialize

Normalizer = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

_LEADING_BYTES = 32
_KEEP_POLICIES = {
    "smallest": (asc_nulls_last, F.min),
    "largest": (desc_nulls_last, F.max),
}


def fold_case_and_spacing(text: Column) -> Column:
    """Normalize text by lowercasing it and collapsing and trimming whitespace."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def find_duplicates(
    documents: DataFrame,
    normalize: Normalizer | None = None,
    keep: KeepPolicy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalized text.

    Each duplicate group keeps its smallest or largest id. Null and empty texts are treated as equal. A null id is kept
    only if its group has no non-null id. Identical rows each count towards the group size and get the same ``kept``
    flag. Empty input produces empty output.
    """
    sort_order, keep_agg = _KEEP_POLICIES[keep]
    content_df = documents.select(
        col(id_column).alias("id"),
        _normalized_bytes(text_column, normalize).alias("content"),
    )
    runs_df = materialize(_find_duplicate_runs(content_df, sort_order("id")))

    # Each range has a run at each of its two boundaries, so this table's size scales with the number of tasks.
    text_window = Window.partitionBy("border_content")
    merged_runs_df = runs_df.filter(col("border_content").isNotNull()).select(
        RANGE_COLUMN,
        "run",
        struct(
            keep_agg("keep_id").over(text_window).alias("keep_id"),
            F.sum("size").over(text_window).alias("size"),
        ).alias("whole"),
    )
    group = coalesce("whole", struct("keep_id", "size"))
    return runs_df.join(
        broadcast(merged_runs_df), [RANGE_COLUMN, "run"], "left"
    ).select(
        col("id").alias(id_column),
        group["keep_id"].alias("keep_id"),
        group["size"].alias("group_size"),
        col("id").eqNullSafe(group["keep_id"]).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_documents(
    documents: DataFrame,
    normalize: Normalizer | None = None,
    keep: KeepPolicy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one full row per group found by :func:`find_duplicates`, even when rows are identical."""
    duplicates_df = find_duplicates(
        documents, normalize, keep, id_column, text_column
    ).filter("group_size > 1")
    digest = sha2(_normalized_bytes(text_column, normalize), 256)
    return deduplicate_by_group(
        documents,
        struct(id_column, digest.alias("text_sha256")),
        duplicates_df.select(
            struct(id_column, "text_sha256"), "text_sha256", "kept"
        ).toDF("key", "group", "wins"),
    )


def _normalized_bytes(text_column: str, normalize: Normalizer | None) -> Column:
    text = coalesce(text_column, lit(""))
    return (normalize(text) if normalize else text).cast("binary")


def _find_duplicate_runs(content_df: DataFrame, id_order: Column) -> DataFrame:
    """Return each id with its range, its ``run`` of adjacent duplicates, and that run's ``keep_id`` and ``size``."""
    content = col("content")
    content_key = concat_ws(
        "-",
        F.hex(substring(content, 1, _LEADING_BYTES)),
        F.hex(xxhash64(content)),
        lit(""),
    )
    range_key = concat(content_key, F.hex(xxhash64("id")))
    partitioner = RangePartitioner.sample(content_df, range_key)
    lower_bound = partitioner.splitter(col(RANGE_COLUMN) - 1)
    upper_bound = partitioner.splitter(col(RANGE_COLUMN))
    at_boundary = lower_bound.startswith(content_key) | upper_bound.startswith(
        content_key
    )

    sort_window = Window.partitionBy(RANGE_COLUMN).orderBy(content, id_order)
    flagged_df = (
        partitioner.distribute(
            content_df.withColumn(RANGE_COLUMN, partitioner.number_of(range_key))
        )
        .withColumns(
            {
                "opens": ~content.eqNullSafe(lag(content).over(sort_window)),
                "place": row_number().over(sort_window),
            }
        )
        .withColumns(
            {
                "digest": unhex(sha2(content, 256)),
                "border_content": when(col("opens") & at_boundary, content),
            }
        )
    )
    cumulative_window = (
        Window.partitionBy(RANGE_COLUMN)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy(RANGE_COLUMN, "run")
    return flagged_df.withColumn(
        "run", count_if("opens").over(cumulative_window)
    ).select(
        "id",
        RANGE_COLUMN,
        "run",
        "digest",
        "border_content",
        F.max(when(col("opens"), col("id"))).over(run_window).alias("keep_id"),
        count("*").over(run_window).alias("size"),
    )
