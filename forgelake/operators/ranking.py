"""Select the first or top-k rows, globally or per key.

Spark recognises a filter on ``row_number`` and applies the limit in every task before the shuffle. A hot key
therefore shuffles at most ``k`` rows per task, and columns that the caller doesn't use are still pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

Order = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in the ``rank`` column. Null keys form their own group."""
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order_by, 1, rank="_place").drop("_place")


def min_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the smallest tuple of ``columns`` per key, nulls first. Faster than a window for narrow rows."""
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*columns)).alias("least"))
        .select(*keys, "least.*")
    )


def top(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1 in the ``rank`` column. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )
