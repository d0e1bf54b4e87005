"""A keyed Parquet table that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import StructType

from forgelake.operators.ranking import first_per_key
from forgelake.sources.locations import Location
from forgelake.sources.scratch import WorkFolder

TOMBSTONE_COLUMN = "is_removed"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table. Each batch writes its changes to ``batch_id=<n>``; reads return the latest row per key.

    Write cost scales with the changes rather than the table size, and a retried batch overwrites its own partition.
    Every ``full_every`` batches a full snapshot is written instead, so readers scan at most that many partitions.
    A run deletes the partitions it wrote once a snapshot supersedes them and a later batch has been written.
    """

    location: Location
    schema: StructType
    keys: Sequence[str]
    full_every: int = 16
    _written: dict[int, WorkFolder] = field(
        default_factory=dict, init=False, repr=False
    )

    def accumulate(self, df: DataFrame, batch_id: int, *aggregates: Column) -> None:
        """Aggregate ``df`` with the stored rows for its keys and upsert the result. Columns must match the table's."""
        key = struct(*self.keys)
        affected_keys = df.select(key.alias("touched")).distinct()
        existing_df = self._versions(self._batches(before=batch_id)).join(
            affected_keys, key == col("touched"), "left_semi"
        )
        self.upsert(
            self._newest(existing_df)
            .unionByName(df)
            .groupBy(*self.keys)
            .agg(*aggregates),
            batch_id,
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Read one batch's partition, which includes every row that batch inserted or updated."""
        return self._present(self._versions([batch_id]))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one row per changed key. A row whose optional ``is_removed`` column is true deletes its key."""
        if batch_id % self.full_every == 0 and self._batches(before=batch_id):
            existing_df = self._versions(self._batches(before=batch_id))
            changes = self._newest(
                existing_df.unionByName(
                    changes.withColumn("batch_id", lit(batch_id)), True
                )
            )
        self.store(changes, batch_id)

    def store(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the batch's partition without merging. With ``full_every=1``, this replaces the table."""
        partition = self._folder(batch_id)
        with suppress(FileExistsError):
            self._written[batch_id] = WorkFolder(self.location, partition.name)
        partition.writer(df).parquet(partition.path, mode="overwrite")
        min_retained_id = min(self._batches(before=batch_id), default=0)
        for superseded_id in [
            written_id for written_id in self._written if written_id < min_retained_id
        ]:
            self._written.pop(superseded_id).remove()

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the table as of the last committed batch, or the last one ``before`` a given batch ID.

        ``where`` is pushed down to the scan. If it matches one version of a key, it must match all later versions.
        """
        batch_ids = self._batches(before)
        versions = self._versions(batch_ids).filter(
            lit(True) if where is None else where
        )
        return self._newest(versions) if len(batch_ids) > 1 else self._present(versions)

    def _folder(self, batch_id: int) -> Location:
        return self.location / f"batch_id={batch_id}"

    def _batches(self, before: int | None) -> list[int]:
        """Return the committed batch IDs, starting from the last full snapshot."""
        if before is None:
            markers = self.location.glob("batch_id=*/_SUCCESS")
            committed_ids = (
                int(marker.removeprefix("batch_id=").partition("/")[0])
                for marker in markers
            )
            before = 1 + max(committed_ids, default=-1)
        return list(
            range(max(before - 1, 0) // self.full_every * self.full_every, before)
        )

    def _versions(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add("batch_id", "long")
        )
        if not batch_ids:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.location.spark.range(0).select(null_columns).limit(0)
        partition_names = [self._folder(batch_id).name for batch_id in batch_ids]
        return self.location.read(
            "parquet", schema, partition_names, basePath=self.location.path
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return self._present(first_per_key(versions, self.keys, [desc("batch_id")]))

    def _present(self, versions: DataFrame) -> DataFrame:
        return versions.filter(~col(TOMBSTONE_COLUMN).eqNullSafe(True)).select(
            *self.schema.names
        )
