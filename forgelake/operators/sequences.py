"""Compute ``lag`` and running totals per key without forcing all of a key's rows into one task.

Each key's rows are split into consecutive chunks. Window functions run within a chunk, and a small table with one
row per chunk carries state across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    spark_partition_id,
    struct,
    when,
)

from forgelake.sources.scratch import materialize

CHUNK = "chunk"


def with_range_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows evenly on ``order_by`` and add the partition id as ``chunk``.

    There are at most as many chunks as shuffle partitions. The result is materialized because the range boundaries
    are sampled and would differ between evaluations.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(CHUNK, spark_partition_id())
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``chunk`` and ``previous``, a struct of ``columns`` from the key's previous row (null for its first row).

    ``order_by`` must be unique within each key.
    """
    chunked = with_range_chunks(df, [*keys, *order_by])
    key, values = struct(*keys), struct(*columns)
    last_row = F.max(struct(key.alias("key"), *order_by, values.alias("values")))
    last_rows = chunked.groupBy(CHUNK).agg(last_row.alias("last"))
    boundary_rows = last_rows.select(
        CHUNK, lag("last").over(Window.orderBy(CHUNK)).alias("handover")
    )

    lag_within_chunk = lag(values).over(
        Window.partitionBy(*keys, CHUNK).orderBy(*order_by)
    )
    lag_across_chunks = when(col("handover.key") == key, col("handover.values"))
    # Safe to broadcast: there is one boundary row per shuffle partition, regardless of data size.
    return (
        chunked.withColumn("previous", lag_within_chunk)
        .join(broadcast(boundary_rows), CHUNK)
        .withColumn("previous", coalesce("previous", lag_across_chunks))
        .drop("handover")
    )


def with_running_total(
    chunked: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative sum (``running_total``) and overall sum (``total``) of ``value_col`` per key.

    The input must have non-null keys and a ``chunk`` column that is non-decreasing when sorted by ``order_by``.
    """
    key_window = Window.partitionBy(*keys)
    offsets = (
        chunked.groupBy(*keys, CHUNK)
        .agg(F.sum(value_col).alias("subtotal"))
        .select(
            *keys,
            CHUNK,
            (F.sum("subtotal").over(key_window.orderBy(CHUNK)) - col("subtotal")).alias(
                "offset"
            ),
            F.sum("subtotal").over(key_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, CHUNK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked.join(offsets, [*keys, CHUNK])
        .withColumn(
            "running_total", col("offset") + F.sum(value_col).over(running_window)
        )
        .drop("offset")
    )
