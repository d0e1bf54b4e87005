"""Join helpers for skewed keys and large inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from forgelake.session import task_count

Joiner = Callable[[DataFrame], DataFrame]

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024


def lookup(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a per-key summary.

    Adaptive query execution broadcasts a side that is small at runtime and otherwise splits skewed partitions.
    However, it skips the split when an aggregation before or after the join shares its partitioning, which would
    send a hot key to a single task. Also joining on the hash of the keys gives the join its own partitioning.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    keys_match = [col(key) == col(alias) for key, alias in aliases.items()]
    hashes_match = xxhash64(*keys) == xxhash64(*aliases.values())
    return rows.join(
        summary.withColumnsRenamed(aliases), [*keys_match, hashes_match], how
    ).drop(*aliases.values())


@contextmanager
def repeated_lookup(rows: DataFrame, key: str) -> Iterator[Joiner]:
    """Yield a function that joins materialized rows to successive per-key summaries, shuffling the rows only once.

    The rows are partitioned by key and cached until the context exits. Keys with more than one task's share of the
    rows are salted across all tasks. There can't be more hot keys than tasks, which bounds the collect to the driver.
    """
    num_partitions = task_count(rows.sparkSession)
    hot_keys = (
        rows.groupBy(key).count().filter(col("count") > rows.count() / num_partitions)
    )
    num_salts = when(
        col(key).isin([row[key] for row in hot_keys.collect()]), num_partitions
    ).otherwise(1)
    salted = rows.withColumn("salt", pmod(F.hash(*rows.columns), num_salts))
    cached = (
        salted.repartition(num_partitions, key, "salt")
        .sortWithinPartitions(key, "salt")
        .persist()
    )

    def join_summary(summary: DataFrame) -> DataFrame:
        salted_summary = summary.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        return cached.join(salted_summary, [key, "salt"]).drop("salt")

    try:
        yield join_summary
    finally:
        cached.unpersist()


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit. Otherwise the join shuffles as usual."""
    return broadcast(rows) if size_bytes <= BROADCAST_LIMIT_BYTES else rows
