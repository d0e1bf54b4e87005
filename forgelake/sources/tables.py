"""Parquet tables in the data lake, optionally partitioned by day."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, struct
from pyspark.sql.types import StructType

from forgelake.sources.locations import Location
from forgelake.sources.scratch import WorkFolder

Day = date | None

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_VERSION = "_version"


def collect_days(column: str) -> Column:
    """Collect a column's distinct dates, wrapped in structs to preserve null. Low cardinality keeps the set small."""
    return collect_set(struct(column))


def day_partition_filter(column: str, days: Collection[Day]) -> Column:
    """Build a partition-pruning predicate for the given days, which may include null."""
    in_days = col(column).isin(sorted(day for day in days if day is not None))
    return in_days | col(column).isNull() if None in days else in_days


def day_partition_location(table: Location, column: str, day: Day) -> Location:
    """Return the location of one day's partition."""
    return table / f"{column}={day or NULL_PARTITION}"


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet table. Rows with a null day go to the default partition."""

    location: Location
    schema: StructType | str | None = None
    day_column: str | None = None

    def exists(self) -> bool:
        """Return whether a write to the table has ever completed."""
        return (self.location / "_SUCCESS").exists() or self.is_mid_update()

    def is_mid_update(self) -> bool:
        """Return whether an update has started replacing files but has not finished."""
        return self._pending_change() is not None

    def version(self) -> str:
        """Return a token that changes with the data. Empty unless the table is partitioned or explicitly versioned."""
        return (self.location / _VERSION).read_text()

    def read(self) -> DataFrame:
        """Read the table."""
        return self.location.read("parquet", self.schema)

    def write(
        self, df: DataFrame, version: str | None = None, gathered: bool = False
    ) -> DataFrame:
        """Overwrite the table and read it back. ``df`` must not be derived from this table.

        Set ``gathered`` to skip the shuffle when ``df`` is already clustered by day.
        """
        if self._pending.exists():
            self._pending.write_text("")
        self._save(df if gathered else self._clustered(df), replace_all=True)
        self._set_version(version)
        return self.location.read("parquet", df.schema).select(*df.columns)

    def write_days(self, df: DataFrame, days: Collection[Day]) -> None:
        """Overwrite the given day partitions. ``df`` must not be derived from this table. Safe to retry."""
        self.finish_update()
        self._set_version(None)
        self._save_days(self._clustered(df), days)

    def update(
        self,
        df: DataFrame,
        days: Collection[Day] | None = None,
        version: str | None = None,
    ) -> None:
        """Overwrite the given day partitions, or the whole table. ``df`` may be derived from this table.

        The data is staged next to the table before any existing file is modified. If the job fails after that,
        :meth:`finish_update` completes the update from the staged copy.
        """
        staging = WorkFolder(self._staging)
        staging.location.writer(self._clustered(df)).parquet(staging.location.path)
        iso_days = None if days is None else [day and day.isoformat() for day in days]
        manifest = {
            "folder": staging.location.name,
            "days": iso_days,
            "schema": df.schema.jsonValue(),
        }
        self._pending.write_text(json.dumps({**manifest, "version": version}))
        self.finish_update()
        staging.remove()

    def finish_update(self) -> None:
        """Complete an interrupted :meth:`update`, if any. Call this before reading the table for an update."""
        manifest = self._pending_change()
        if manifest is None:
            return
        staged_df = (self._staging / manifest["folder"]).read(
            "parquet", StructType.fromJson(manifest["schema"])
        )
        if manifest["days"] is None:
            self._save(staged_df, replace_all=True)
        else:
            self._save_days(
                staged_df, [day and date.fromisoformat(day) for day in manifest["days"]]
            )
        self._set_version(manifest.get("version"))
        self._pending.write_text("")

    @property
    def _staging(self) -> Location:
        return self.location.parent / "_staging" / self.location.name

    @property
    def _pending(self) -> Location:
        return self._staging / "pending.json"

    def _pending_change(self) -> dict[str, Any] | None:
        try:
            return json.loads(self._pending.read_text())
        except json.JSONDecodeError:
            # The manifest is written before any table file changes, so an empty or partial one needs no recovery.
            return None

    def _set_version(self, version: str | None) -> None:
        if version or self.day_column:
            (self.location / _VERSION).write_text(version or uuid.uuid4().hex)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by day to avoid small files. Rebalancing splits skewed days across multiple tasks."""
        return df.hint("rebalance", self.day_column) if self.day_column else df

    def _save(self, df: DataFrame, replace_all: bool) -> None:
        writer = self.location.writer(df).mode("overwrite")
        if self.day_column:
            writer = writer.partitionBy(self.day_column)
        writer.option(
            "partitionOverwriteMode", "static" if replace_all else "dynamic"
        ).parquet(self.location.path)

    def _save_days(self, df: DataFrame, days: Collection[Day]) -> None:
        observation = Observation()
        self._save(
            df.observe(observation, collect_days(self.day_column).alias("days")),
            replace_all=False,
        )
        # Dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
        for day in set(days) - {row[0] for row in observation.get["days"]}:
            partition = day_partition_location(self.location, self.day_column, day)
            if partition.exists():
                partition.writer(df.drop(self.day_column).limit(0)).mode(
                    "overwrite"
                ).parquet(partition.path)
