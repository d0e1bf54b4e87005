"""Replay stored events as a stream to backfill or test a live table."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, percentile_approx, struct, when
from pyspark.sql.types import StructType

from forgelake.functions.checksums import checksum
from forgelake.functions.times import HOUR, file_hour, period_number
from forgelake.sources.locations import Location, get_input_files
from forgelake.sources.schemas import LOADED_EVENT_SCHEMA, prune_schema
from forgelake.sources.scratch import WorkFolder

DEFAULT_BATCH_COUNT = 3

# Limits how much data is reprocessed when a batch is interrupted.
MAX_FILES_PER_BATCH = 4_000

# Keeps replay files small enough for each batch to be spread across many tasks.
_MAX_ROWS_PER_FILE = 200_000

_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}
_FILE_VERSION_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


def count_files(folder: Location) -> int:
    """Count the files a streaming read would discover in the folder and its subfolders."""
    return len(get_input_files(folder.read("binaryFile", **_RECURSIVE_LOOKUP_OPTIONS)))


def files_per_batch(file_count: int, batch_count: int) -> int:
    """Return the files per trigger needed for about ``batch_count`` batches, capped at ``MAX_FILES_PER_BATCH``."""
    return min(max(ceil(file_count / batch_count), 1), MAX_FILES_PER_BATCH)


def stream_events(
    folder: Location, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream nested events from the Parquet files in a folder and its subfolders."""
    rate_limit = (
        {"maxFilesPerTrigger": str(max_files_per_trigger)}
        if max_files_per_trigger
        else {}
    )
    return folder.stream(
        "parquet", LOADED_EVENT_SCHEMA, **_RECURSIVE_LOOKUP_OPTIONS, **rate_limit
    )


def replay(
    table: Location,
    landing_dir: Location,
    fields: Collection[str],
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay a table of nested events as several micro-batches, in no particular order.

    A table with enough files is streamed in place. Otherwise, since a batch cannot read part of a file, it is first
    copied to ``landing_dir`` as smaller files, once per table version and with only the required ``fields``.
    """
    file_count = count_files(table)
    if file_count >= batch_count:
        return stream_events(table, files_per_batch(file_count, batch_count))
    events = table.read(
        "parquet",
        prune_schema(StructType.fromDDL(LOADED_EVENT_SCHEMA), fields),
        **_RECURSIVE_LOOKUP_OPTIONS,
    )
    row_count, version = (
        _rows_per_file(events).agg(F.sum("count"), checksum("stored_in")).first()
    )
    copy_dir = landing_dir / f"copy{version}"
    if not copy_dir.exists():
        rows_per_file = min(ceil((row_count or 0) / batch_count), _MAX_ROWS_PER_FILE)
        with WorkFolder(landing_dir.parent) as staging:
            landing_dir.writer(events).option(
                "maxRecordsPerFile", rows_per_file
            ).parquet((staging.location / "copy").path)
            staging.hand_over("copy", copy_dir)
    return stream_events(
        landing_dir, files_per_batch(count_files(copy_dir), batch_count)
    )


def replay_by_file_hour(
    table: Location, landing_dir: Location, batch_count: int = DEFAULT_BATCH_COUNT
) -> Iterator[DataFrame]:
    """Publish nested events that have a file hour to ``landing_dir`` in chunks of whole hours, earliest first.

    Yields a stream over ``landing_dir`` after each chunk, which the caller runs until it has caught up. Chunks
    published by a previous run are not republished, and the rest are staged in a single pass. A table whose files
    were written in file-hour order is streamed in place without copying.
    """
    events = table.read("parquet", LOADED_EVENT_SCHEMA, **_RECURSIVE_LOOKUP_OPTIONS)
    hour = period_number(file_hour(col("source_file")), HOUR)
    if (file_count := count_files(table)) >= batch_count and _is_in_order(events, hour):
        yield stream_events(table, files_per_batch(file_count, batch_count))
        return
    quantiles = percentile_approx(
        hour, [(i + 1) / batch_count for i in range(batch_count)]
    )
    end_hours, version = (
        _rows_per_file(events, "source_file")
        .agg(quantiles, checksum("stored_in"))
        .first()
    )
    chunk_dirs = {
        end_hour: landing_dir / f"copy{version}-until{end_hour}"
        for end_hour in sorted(set(end_hours or []))
    }
    pending_end_hours = [
        end_hour for end_hour, chunk_dir in chunk_dirs.items() if not chunk_dir.exists()
    ]

    with WorkFolder(landing_dir.parent) as staging:
        if pending_end_hours:
            chunk_end_hour = coalesce(
                *(when(col("hour") <= end_hour, end_hour) for end_hour in chunk_dirs)
            )
            chunked_events = (
                events.withColumn("hour", hour)
                .withColumn("until", chunk_end_hour)
                .drop("hour")
            )
            writer = landing_dir.writer(chunked_events).option(
                "maxRecordsPerFile", _MAX_ROWS_PER_FILE
            )
            writer.parquet((staging.location / "copy").path, partitionBy="until")
        for end_hour, chunk_dir in chunk_dirs.items():
            if end_hour in pending_end_hours:
                staging.hand_over(f"copy/until={end_hour}", chunk_dir)
            yield stream_events(landing_dir)


def _is_in_order(events: DataFrame, hour: Column) -> bool:
    """Return whether ``hour`` never decreases when files are read in modification-time order, as a stream does."""
    by_file = _rows_per_file(events, "source_file").groupBy("stored_in")
    hour_ranges = by_file.agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
    # Files with the same mtime may be read in any order. The unpartitioned window has only one row per mtime.
    ranges_by_mtime = hour_ranges.groupBy(
        col("stored_in.file_modification_time").alias("written_at")
    ).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        count("first").alias("files"),
    )
    previous_max = F.max("last").over(
        Window.orderBy("written_at").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_by_mtime.withColumn("reached", previous_max)
        .filter("first < reached OR files > 1 AND first < last")
        .isEmpty()
    )


def _rows_per_file(events: DataFrame, *columns: str) -> DataFrame:
    """Count rows grouped by ``columns`` and Parquet file version (the ``stored_in`` struct)."""
    return events.groupBy(
        *columns, struct(*_FILE_VERSION_COLUMNS).alias("stored_in")
    ).count()
