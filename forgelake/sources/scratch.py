"""Intermediate results, kept as Parquet in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of any executor, and gives the planner a true size, so that
it broadcasts a side only when that side is known to be small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forgelake.session import is_local
from forgelake.sources.locations import Location


def shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgelake-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


class WorkFolder:
    """A temporary folder owned by this run, uniquely named by default. Cleanup never deletes any other path.

    As a context manager, it creates the folder on entry and deletes it on exit.
    """

    def __init__(self, parent: Location, name: str | None = None):
        self.location = parent / (name or f"work-{uuid.uuid4().hex}")
        self._file_system, self._path = self.location.hadoop()
        if name and self._file_system.exists(self._path):
            raise FileExistsError(self.location.path)

    def __enter__(self) -> WorkFolder:
        self.location.make_folder()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def hand_over(self, entry: str, target: Location) -> None:
        """Move a staged file or folder to a new path on the same file system."""
        target.parent.make_folder()
        if not self._file_system.rename(
            (self.location / entry).hadoop()[1], target.hadoop()[1]
        ):
            raise OSError(f"Could not move {entry} to {target.path}.")

    def remove(self) -> None:
        """Remove the folder immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        """Remove the folder when the application exits."""
        self._file_system.deleteOnExit(self._path)


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized in scratch space, with the metrics observed during the write."""

    rows: DataFrame
    figures: dict[str, Any]
    folder: WorkFolder

    def discard(self) -> None:
        """Delete the snapshot's files immediately. ``rows`` cannot be read afterwards."""
        self.folder.remove()


def snapshot(rows: DataFrame, **figures: Column) -> Snapshot:
    """Materialize ``rows`` until the application exits. ``figures`` are aggregate metrics to observe on write."""
    folder = WorkFolder(shared_folder(rows.sparkSession))
    observation = Observation()
    if figures:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        )
    rows.write.parquet(folder.location.path)
    folder.remove_on_exit()
    return Snapshot(
        folder.location.read("parquet", rows.schema),
        observation.get if figures else {},
        folder,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to avoid recomputation in a plan that reads them several times."""
    return snapshot(rows).rows


def read_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Read snapshots that share a schema in a single scan."""
    first_df = snapshots[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(snap.folder.location.path for snap in snapshots)
    )
