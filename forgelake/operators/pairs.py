"""Generate pairs of rows within each group, distributing large groups across many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from forgelake.operators.joins import lookup
from forgelake.session import task_count

TILE_SIDE = 1_000


def match_members(
    rows: DataFrame, keys: Sequence[str], member: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Self-join each group, returning ``keys`` and the row structs ``a`` and ``b`` where ``a[member] < b[member]``.

    The output is quadratic in the group size, so callers should first filter out rows that can't contribute. Groups
    that are still large are split into square tiles, which bounds the work per join key.
    """
    hot_keys = (
        rows.groupBy(*keys)
        .agg(ceil(count("*") / tile_side).alias("strips"))
        .filter(col("strips") > 1)
    )
    num_strips = coalesce("strips", lit(1))
    tiled = lookup(rows, hot_keys, keys, "left").select(
        *keys,
        struct(*rows.drop(*keys).columns).alias("row"),
        pmod(xxhash64(member), num_strips).alias("own_strip"),
        explode(sequence(lit(0), num_strips - 1)).alias("other_strip"),
    )
    join_keys = [*keys, "strip_a", "strip_b"]
    # A fixed partition count stops Spark from coalescing partitions with small input but large output.
    num_partitions = task_count(rows.sparkSession)
    side_a = tiled.toDF(*keys, "a", "strip_a", "strip_b").repartition(
        num_partitions, *join_keys
    )
    side_b = tiled.toDF(*keys, "b", "strip_b", "strip_a").repartition(
        num_partitions, *join_keys
    )
    return (
        side_a.join(side_b, join_keys)
        .filter(col("a")[member] < col("b")[member])
        .select(*keys, "a", "b")
    )


def match_sides(
    left: DataFrame,
    right: DataFrame,
    key: str,
    group_size: str,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Run a tiled join on a key that may be skewed on both sides. Both inputs need the ``group_size`` column."""
    num_strips = ceil(col(group_size) / tile_side)
    join_keys = [key, "left_strip", "right_strip"]

    def to_tiles(rows: DataFrame, strip_col: str, other_strip_col: str) -> DataFrame:
        salted = rows.withColumn(strip_col, pmod(xxhash64(*rows.columns), num_strips))
        exploded = salted.withColumn(
            other_strip_col, explode(sequence(lit(0), num_strips - 1))
        ).drop(group_size)
        return exploded.repartition(task_count(rows.sparkSession), *join_keys)

    joined = to_tiles(left, "left_strip", "right_strip").join(
        to_tiles(right, "right_strip", "left_strip"), join_keys
    )
    return joined.drop(*join_keys[1:])
