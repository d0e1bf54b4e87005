"""Shared helpers for near-duplicate search: tiling of skewed buckets and connected components of matched pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from forgelake.operators.components import connected_components
from forgelake.operators.joins import broadcast_if_small, lookup
from forgelake.session import task_count
from forgelake.sources.scratch import materialize, snapshot

_LAYOUT_ROW_BYTES = 100


def group_into_tiles(
    df: DataFrame, bucket_keys: Sequence[str], rows_per_strip: int
) -> GroupedData:
    """Group rows into tiles of at most about ``2 * rows_per_strip`` rows that cover every pair within a bucket.

    A bucket within that limit forms one tile. Larger buckets are salted into strips by a hash of ``node``, and each
    tile holds one or two strips, identified by the added ``strip`` column. Rows with the same non-zero ``side`` don't
    need to be compared, so their strips are only paired with those of other sides. ``df`` is scanned twice.
    """
    bucket_window = Window.partitionBy(*bucket_keys)
    side_strips = col("strips")
    first_strip = col("first_strip")
    total_strips = col("all_strips")
    skewed_buckets = snapshot(
        df.groupBy(*bucket_keys, "side")
        .agg(
            count("*").alias("rows"), ceil(count("*") / rows_per_strip).alias("strips")
        )
        .withColumns(
            {
                "first_strip": F.sum(side_strips).over(bucket_window.orderBy("side"))
                - side_strips,
                "all_strips": F.sum(side_strips).over(bucket_window),
                "rows": F.sum("rows").over(bucket_window),
            }
        )
        .filter(col("rows") > 2 * rows_per_strip),
        count=count("*"),
    )
    layout_df = broadcast_if_small(
        skewed_buckets.rows, skewed_buckets.figures["count"] * _LAYOUT_ROW_BYTES
    )

    other_side_strips = transform(
        sequence(lit(0), total_strips - side_strips),
        lambda n: when(n < first_strip, n).otherwise(n + side_strips),
    )
    paired_strips = (
        when(total_strips.isNull(), array(lit(0)))
        .when(col("side") == 0, sequence(lit(0), total_strips - 1))
        .otherwise(F.filter(other_side_strips, lambda strip: strip < total_strips))
    )
    strip_id = coalesce(first_strip + pmod(xxhash64("node"), side_strips), lit(0))
    tile_keys = [*bucket_keys, "low_strip", "high_strip"]
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    return (
        df.join(layout_df, [*bucket_keys, "side"], "left")
        .select(
            *df.columns,
            strip_id.alias("strip"),
            explode(paired_strips).alias("partner"),
        )
        .withColumns(
            {
                "low_strip": least("strip", "partner"),
                "high_strip": greatest("strip", "partner"),
            }
        )
        .drop("partner")
        .repartition(task_count(df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, edge_count: int
) -> DataFrame:
    """Return nodes with an edge or multiple ``copies``. ``component_id`` is the component's minimum ``least_id``."""
    roots = connected_components(edges, edge_count=edge_count)
    members = materialize(
        nodes.join(roots, "node", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .withColumn("root", coalesce("root", "node"))
    )
    labels = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return lookup(members, labels, ["root"]).drop("root")
