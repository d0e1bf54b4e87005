"""Validate and decompress downloaded gzip archives inside Spark tasks.

Spark can neither decompress a binary column nor write raw bytes to a named file, so these steps use Python. They
stream each archive in blocks and never hold its full decompressed content in memory.

An archive's integrity is only known once it has been read to the end. It is therefore decompressed to a staging file
during validation, and the selected files are moved into place afterwards, so each archive is read and decompressed
only once.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable
from functools import partial
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from forgelake.operators.tasks import Batches, map_batches
from forgelake.session import task_count
from forgelake.sources.locations import Location

_BLOCK_BYTES = 1 << 20

_INSPECTION_SCHEMA = pa.schema(
    [
        ("fetch_id", pa.int64()),
        ("archive", pa.string()),
        ("error", pa.string()),
        ("size_bytes", pa.int64()),
        ("line_count", pa.int64()),
        ("sha256", pa.string()),
        ("draft", pa.string()),
    ]
)


def inspect_downloads(landing: DataFrame, staging: Location | None = None) -> DataFrame:
    """Return one row per download with its decompressed size, line count and SHA-256, or an ``error`` if invalid.

    If ``staging`` is given, each download is also decompressed to a new file there, named in the ``draft`` column.
    """
    inspect = partial(_inspect_batches, staging and staging.arrow_uri())
    return map_batches(
        landing.select("fetch_id", "file_name", "content"), inspect, _INSPECTION_SCHEMA
    )


def publish(selected_files: DataFrame, staging: Location, target: Location) -> None:
    """Move each staged file (``draft``) to ``stored_as`` in ``target``, which must be on the same file system.

    Partial files never appear in ``target``, and task retries are idempotent.
    """
    moves = selected_files.select("draft", "stored_as").repartition(
        task_count(target.spark), "draft"
    )
    moved = map_batches(
        moves,
        partial(_move_staged_files, staging.arrow_uri(), target.arrow_uri()),
        moves.schema,
    )
    moved.write.format("noop").mode("append").save()


def _inspect_batches(drafts_uri: str | None, batches: Batches) -> Batches:
    inspect = (
        partial(_write_staging_file, *fs.FileSystem.from_uri(drafts_uri))
        if drafts_uri
        else _compute_archive_stats
    )
    for batch in batches:
        downloads = zip(
            batch["fetch_id"].to_pylist(),
            batch["file_name"].to_pylist(),
            batch["content"],
        )
        rows = [
            {"fetch_id": fetch_id, "archive": name, **inspect(content)}
            for fetch_id, name, content in downloads
        ]
        yield pa.RecordBatch.from_pylist(rows, _INSPECTION_SCHEMA)


def _write_staging_file(
    file_system: fs.FileSystem, folder: str, content: pa.BinaryScalar
) -> dict[str, Any]:
    file_name = uuid.uuid4().hex
    with file_system.open_output_stream(
        f"{folder}/{file_name}", compression=None
    ) as stream:
        return {"draft": file_name, **_compute_archive_stats(content, stream.write)}


def _compute_archive_stats(
    content: pa.BinaryScalar, consume: Callable[[bytes], Any] | None = None
) -> dict[str, Any]:
    if not content.is_valid or content.as_buffer().size == 0:
        return {"error": "The download has no content"}
    digest = hashlib.sha256()
    size = 0
    newline_count = 0
    ends_with_newline = True
    try:
        with gzip.GzipFile(
            fileobj=pa.BufferReader(content.as_buffer()), mode="rb"
        ) as stream:
            while block := stream.read(_BLOCK_BYTES):
                digest.update(block)
                size += len(block)
                newline_count += block.count(b"\n")
                ends_with_newline = block.endswith(b"\n")
                if consume:
                    consume(block)
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        return {"error": str(error)}
    return {
        "size_bytes": size,
        "line_count": newline_count + (not ends_with_newline),
        "sha256": digest.hexdigest(),
    }


def _move_staged_files(drafts_uri: str, target_uri: str, batches: Batches) -> Batches:
    file_system, staging_dir = fs.FileSystem.from_uri(drafts_uri)
    _, target_dir = fs.FileSystem.from_uri(target_uri)
    for batch in batches:
        for move in batch.to_pylist():
            destination = f"{target_dir}/{move['stored_as']}"
            try:
                file_system.move(f"{staging_dir}/{move['draft']}", destination)
            except FileNotFoundError:
                # An earlier attempt of this task may have already moved the staged file.
                if not file_system.get_file_info(destination).is_file:
                    raise
        yield batch
