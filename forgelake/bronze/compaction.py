"""Compact many small hourly files into a few compressed files per day.

A gzip file may consist of many members. Lines are compressed into members by the tasks that read them, so only
compressed bytes are shuffled, and the task that writes a file just concatenates its members.
"""

from __future__ import annotations

import gzip
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    format_string,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    substring_index,
    xxhash64,
)

from forgelake.functions.checksums import checksum
from forgelake.functions.times import leading_date
from forgelake.operators.tasks import Batches, map_batches
from forgelake.sources.event_files import read_lines_preserving_bom
from forgelake.sources.lake import ValidationError
from forgelake.sources.locations import Location
from forgelake.sources.scratch import materialize
from forgelake.sources.tables import NULL_PARTITION

# Uncompressed size. Gzip is not splittable, so this also bounds how much one downstream task has to read.
TARGET_FILE_BYTES = 512 * 1024 * 1024

_METRIC_COLUMNS = ("line_count", "size_bytes", "checksum")
_GZIP_MEMBER_SCHEMA = pa.schema([("file_date", pa.date32()), ("member", pa.binary())])
_STORED_LINE_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("line_text", pa.binary())]
)
_CHUNK_BYTES = 1 << 20


def compact(
    source: Location, target: Location, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Overwrite ``target`` with all lines of ``source`` as gzip text, partitioned by ``file_date``.

    Each day's file count depends on its volume and is capped at its source file count. The source is not modified.
    Returns one row of metrics per day, or raises ``ValidationError`` if the lines read back differ from the source.
    """
    if target.overlaps(source):
        raise ValueError(
            f"The compacted files at {target.path} must lie apart from their source at {source.path}."
        )
    lines = read_lines_preserving_bom(source).withColumn(
        "file_date", leading_date(col("file_name"))
    )
    file_metrics = lines.groupBy("file_name").agg(*_metric_aggregates())
    source_metrics = materialize(
        file_metrics.groupBy(leading_date(col("file_name")).alias("day")).agg(
            count("*").alias("source_files"),
            struct(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS)).alias("due"),
        )
    )
    same_day = col("file_date").eqNullSafe(col("day"))

    # Assign members to files by hashing their scan position, which avoids skew from huge files or duplicate lines.
    # A retried task reads the same split, so the positions are deterministic.
    part = pmod(
        xxhash64("position"),
        least("source_files", ceil(col("due.size_bytes") / file_bytes)),
    )
    partition_value = coalesce(col("file_date").cast("string"), lit(NULL_PARTITION))
    binary_lines = lines.select("file_date", col("line_text").cast("binary"))
    members = (
        map_batches(
            binary_lines,
            partial(_compress_batches, min(file_bytes, _CHUNK_BYTES)),
            _GZIP_MEMBER_SCHEMA,
        )
        .withColumn("position", monotonically_increasing_id())
        .join(source_metrics, same_day)
        .select(
            format_string("file_date=%s/part-%05d.txt.gz", partition_value, part).alias(
                "file"
            ),
            "member",
        )
        .repartition("file")
        .sortWithinPartitions("file")
    )
    truncate_writer = target.writer(
        lines.select("file_date", "line_text").limit(0)
    ).option("partitionOverwriteMode", "static")
    truncate_writer.mode("overwrite").partitionBy("file_date").text(target.path)
    written_files = map_batches(
        members,
        partial(_concatenate_gzip_members, target.arrow_uri()),
        members.select("file").schema,
    )
    written_files.write.format("noop").mode("append").save()

    target_lines = _read_gzip_lines(target)
    target_metrics = (
        target_lines.groupBy("file_path")
        .agg(*_metric_aggregates())
        .groupBy(
            leading_date(substring_index("file_path", "/file_date=", -1)).alias(
                "file_date"
            )
        )
        .agg(
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
            count("*").alias("compacted_files"),
        )
    )
    comparison = materialize(source_metrics.join(target_metrics, same_day, "full"))
    mismatch = comparison.filter(
        ~struct(*_METRIC_COLUMNS).eqNullSafe(col("due"))
    ).first()
    if mismatch:
        raise ValidationError(
            f"The lines in {target.path} differ from the originals: {mismatch}."
        )
    return comparison.select(
        "file_date", "source_files", "line_count", "size_bytes", "compacted_files"
    )


def _compress_batches(member_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        lines = batch["line_text"].to_pylist()
        chunk_ids = (size // member_bytes for size in accumulate(map(len, lines)))
        for (day, _), group in groupby(
            zip(batch["file_date"].to_pylist(), chunk_ids, lines), itemgetter(0, 1)
        ):
            text = b"".join(line + b"\n" for *_, line in group)
            yield pa.record_batch(
                [[day], [gzip.compress(text, compresslevel=6, mtime=0)]],
                _GZIP_MEMBER_SCHEMA,
            )


def _concatenate_gzip_members(target_uri: str, batches: Batches) -> Batches:
    file_system, root = fs.FileSystem.from_uri(target_uri)
    members = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["member"])
    )
    for name, group in groupby(members, itemgetter(0)):
        file_system.create_dir(f"{root}/{name.rpartition('/')[0]}")
        with file_system.open_output_stream(
            f"{root}/{name}", compression=None
        ) as stream:
            for _, member in group:
                stream.write(member.as_buffer())
        yield pa.record_batch([[name]], ["file"])


def _read_gzip_lines(folder: Location) -> DataFrame:
    """Read a folder's gzip files as ``file_path`` and ``line_text``. Spark's reader would strip a byte order mark."""
    files = folder.read("binaryFile", recursiveFileLookup="true").select(
        "path", "content"
    )
    return map_batches(files, _decompress_batches, _STORED_LINE_SCHEMA).withColumn(
        "line_text", col("line_text").cast("string")
    )


def _decompress_batches(batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with gzip.GzipFile(
                fileobj=pa.BufferReader(content.as_buffer()), mode="rb"
            ) as stream:
                while lines := stream.readlines(_CHUNK_BYTES):
                    yield pa.record_batch(
                        [[path] * len(lines), [line[:-1] for line in lines]],
                        _STORED_LINE_SCHEMA,
                    )


def _metric_aggregates() -> list[Column]:
    aggregates = (
        count("*"),
        F.sum(octet_length("line_text") + 1),
        checksum("line_text"),
    )
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, _METRIC_COLUMNS)
    ]
