"""Deduplicate redelivered records across the micro-batches of a stream."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    left,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from forgelake.operators.ranking import first_per_key
from forgelake.sources.locations import Location
from forgelake.sources.scratch import snapshot
from forgelake.streaming.runner import StreamRunner

BUCKET_COLUMN = "shelf"

_ID_BUCKETS = 4_096
_ID_DIGITS_PER_BUCKET = 8


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by ``shelf_column`` and batch ID. A retried batch overwrites its partitions."""

    location: Location
    schema: StructType
    shelf_column: str = BUCKET_COLUMN

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, which must be identical on every retry."""
        writer = self.location.writer(
            df.withColumn("batch_id", lit(batch_id)).hint(
                "rebalance", self.shelf_column
            )
        )
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.shelf_column, "batch_id"
        )
        writer.parquet(self.location.path, mode="overwrite")

    def read(
        self, shelves: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all batches, or those ``before`` a batch ID. ``shelves`` limits listing and reading to those buckets."""
        self.location.make_folder()
        partition_globs = None
        if shelves is not None:
            pattern = f"{self.shelf_column}={{{','.join(map(str, shelves))}}}"
            partition_globs = [pattern] if self.location.count_matches(pattern) else []
        schema = StructType(list(self.schema)).add("batch_id", "long")
        df = self.location.read(
            "parquet", schema, partition_globs, basePath=self.location.path
        )
        return (df if before is None else df.filter(col("batch_id") < before)).select(
            *self.schema.names
        )


@dataclass(frozen=True)
class DeduplicatedBatch:
    """A micro-batch's ``new`` rows, their buckets (``shelves``) and the log of processed keys (``seen``)."""

    new: DataFrame
    batch_id: int
    shelves: Collection[int]
    seen: BatchLog

    def earlier(self, reach: int = 0) -> DataFrame:
        """Return the keys from previous batches in this batch's buckets and up to ``reach`` buckets on either side."""
        buckets = {
            bucket + offset
            for bucket in self.shelves
            for offset in range(-reach, reach + 1)
        }
        return self.seen.read(buckets, before=self.batch_id).drop(
            BUCKET_COLUMN, "arrived_at"
        )


def id_bucket(event_id: Column) -> Column:
    """Bucket keys that have no timestamp by ID prefix. IDs increase over time, so a batch usually spans few buckets."""
    return pmod(
        xxhash64(left(event_id, length(event_id) - _ID_DIGITS_PER_BUCKET)),
        lit(_ID_BUCKETS),
    )


def foreach_deduplicated_batch(
    stream: DataFrame,
    bucket: Column,
    runner: StreamRunner,
    process_batch: Callable[[DeduplicatedBatch], None],
    keys: Sequence[str] | None = None,
) -> None:
    """Call ``process_batch`` on each batch, keeping only the first row to arrive per ``keys`` (default: all columns).

    ``bucket`` must be a number determined by the keys, with low cardinality per batch. Duplicates within a batch are
    dropped map-side before any shuffle, so a heavily duplicated key causes no skew. A retried batch gets the same rows.
    """
    keys = list(keys or stream.columns)
    log_columns = [
        *keys,
        current_timestamp().alias("arrived_at"),
        bucket.alias(BUCKET_COLUMN),
    ]
    seen_log = BatchLog(runner.checkpoint / "seen", stream.select(*log_columns).schema)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_snapshot = snapshot(
            first_per_key(batch_df, keys, batch_df.columns), shelves=collect_set(bucket)
        )
        seen_keys = seen_log.read(batch_snapshot.figures["shelves"], before=batch_id)
        if runner.memory:
            seen_keys = seen_keys.filter(
                col("arrived_at")
                >= current_timestamp() - lit(runner.memory).cast("interval")
            )
        seen_keys = seen_keys.select(struct(*keys).alias("known"))
        new_df = batch_snapshot.rows.join(
            seen_keys, struct(*keys) == col("known"), "left_anti"
        )
        new_snapshot = snapshot(new_df, shelves=collect_set(bucket))
        seen_log.add(new_snapshot.rows.select(*log_columns), batch_id)
        process_batch(
            DeduplicatedBatch(
                new_snapshot.rows, batch_id, new_snapshot.figures["shelves"], seen_log
            )
        )
        batch_snapshot.discard()
        new_snapshot.discard()

    runner.for_each_batch(stream, deduplicate_batch)
