"""Storage inventory reports, built from a listing with ``blob_name`` and ``size_bytes``.

The listing can be an inventory table or come from :func:`forgelake.sources.listing.list_files`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    explode,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from forgelake.functions.text import is_placeholder, last_path_segment, to_megabytes
from forgelake.sources.event_files import HOURLY_FILE_SUFFIX_PATTERN
from forgelake.sources.lake import LAYERS

ALL_HOURS = tuple(range(24))

_ARCHIVE_EXTENSION = ".json.gz"


def layer_summary(listing: DataFrame) -> DataFrame:
    """Return one row per layer: whether it exists, and its file count and total size excluding placeholders."""
    name = col("blob_name")
    size = when(~is_placeholder(name), col("size_bytes"))
    layer_stats = (
        listing.withColumn("layer", substring_index(name, "/", 1))
        .filter(name.contains("/") & col("layer").isin(*LAYERS))
        .groupBy("layer")
        .agg(
            count(size).alias("file_count"),
            to_megabytes(F.sum(size)).alias("total_size_mb"),
        )
    )
    expected = listing.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(LAYERS))).alias("layer")
    )
    return (
        expected.join(layer_stats, "layer", "left")
        .select(
            "layer",
            col("file_count").isNotNull().alias("present"),
            "file_count",
            "total_size_mb",
        )
        .fillna(0)
    )


def list_bronze_files(listing: DataFrame) -> DataFrame:
    """List the files in the bronze layer and its subfolders, with their sizes."""
    name = col("blob_name")
    return listing.filter(name.startswith("bronze/") & ~is_placeholder(name)).select(
        name.alias("path"),
        last_path_segment(name).alias("file_name"),
        col("size_bytes").alias("length"),
        to_megabytes(col("size_bytes")).alias("size_mb"),
    )


def totals(files: DataFrame) -> DataFrame:
    """Return a single row with the file count and total ``size_mb``."""
    return files.agg(
        count("*").alias("file_count"),
        coalesce(F.sum("size_mb"), lit(0.0)).alias("total_size_mb"),
    )


def build_hourly_manifest(
    spark: SparkSession,
    first_day: date,
    last_day: date,
    hours: Sequence[int] = ALL_HOURS,
) -> DataFrame:
    """Generate the archive name for each of the given hours on each day of an inclusive date range."""
    date_hours = (
        spark.range((last_day - first_day).days + 1, numPartitions=1)
        .select(date_add(lit(first_day), col("id").cast("int")).alias("file_date"))
        .withColumn("file_hour", explode(lit(list(hours))))
    )
    name = concat(concat_ws("-", "file_date", "file_hour"), lit(_ARCHIVE_EXTENSION))
    return date_hours.select(name.alias("file_name"), "file_date", "file_hour")


def compute_coverage(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the bronze file count, total size and a ``needs_download`` flag to each hour of a manifest."""
    stem = regexp_extract(
        "blob_name",
        rf"^bronze/(\d{{4}}-\d\d-\d\d-\d\d?){HOURLY_FILE_SUFFIX_PATTERN}\z",
        1,
    )
    bronze_stats = (
        listing.filter(col("blob_name").startswith("bronze/"))
        .groupBy(concat(stem, lit(_ARCHIVE_EXTENSION)).alias("file_name"))
        .agg(count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes"))
    )
    return (
        manifest.join(bronze_stats, "file_name", "left")
        .fillna(0)
        .withColumn("needs_download", col("size_bytes") == 0)
    )
