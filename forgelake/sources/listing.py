"""List the files in a directory tree as a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgelake.operators.tasks import map_batches
from forgelake.sources.locations import Location

_ENTRY_SCHEMA = pa.schema(
    [
        ("blob_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us")),
        ("is_folder", pa.bool_()),
    ]
)


def list_files(folder: Location, fanout_depth: int = 1) -> DataFrame:
    """Return one row per file under ``folder``: ``blob_name`` (relative path), ``size_bytes`` and ``modified_at``.

    Unlike Spark's file sources, this includes empty and hidden files. Subfolders at each of the first
    ``fanout_depth`` levels are distributed across tasks, so a large tree is listed in parallel.
    """
    uri = folder.arrow_uri()
    entries_df = folder.spark.range(1, numPartitions=1).selectExpr(
        "'' AS blob_name",
        "0L AS size_bytes",
        "CAST(NULL AS timestamp_ntz) AS modified_at",
        "true AS is_folder",
    )
    for _ in range(fanout_depth):
        entries_df = map_batches(
            entries_df, partial(_expand_folders, uri, False), _ENTRY_SCHEMA
        )
        entries_df = entries_df.repartition(
            folder.spark.sparkContext.defaultParallelism, "blob_name"
        )
    entries_df = map_batches(
        entries_df, partial(_expand_folders, uri, True), _ENTRY_SCHEMA
    )
    return entries_df.filter(~col("is_folder")).drop("is_folder")


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass files through and replace each folder with its entries."""
    file_system, root = fs.FileSystem.from_uri(uri)
    subtree_fs = fs.SubTreeFileSystem(root, file_system)
    for batch in batches:
        entries = batch.to_pylist()
        yield pa.RecordBatch.from_pylist(
            [entry for entry in entries if not entry["is_folder"]], _ENTRY_SCHEMA
        )
        for path in (entry["blob_name"] for entry in entries if entry["is_folder"]):
            file_infos = subtree_fs.get_file_info(
                fs.FileSelector(path, allow_not_found=True, recursive=recursive)
            )
            rows = [
                dict(
                    zip(
                        _ENTRY_SCHEMA.names,
                        (info.path, info.size, info.mtime, not info.is_file),
                    )
                )
                for info in file_infos
            ]
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
