"""Commands that populate the input tables in a data directory from the archive publisher or from a lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from forgelake.bronze import downloads, ingestion, inventory
from forgelake.bronze.archives import inspect_downloads
from forgelake.sources.event_files import (
    parse_events,
    read_matching,
    read_numbered_lines,
)
from forgelake.sources.inputs import input_location, input_path, read_input
from forgelake.sources.lake import Lake
from forgelake.sources.listing import list_files


def download_archives(
    spark: SparkSession,
    data_dir: str,
    base_url: str,
    first_day: date,
    last_day: date,
    hours: Sequence[int] = inventory.ALL_HOURS,
    connections: int = downloads.CONNECTIONS,
    schemes: Sequence[str] = downloads.WEB_SCHEMES,
) -> DataFrame:
    """Download the missing or incomplete hourly archives in a date range, and return those that still need a retry."""
    archives = inventory.build_hourly_manifest(spark, first_day, last_day, hours)
    urls = archives.select(
        concat(lit(f"{base_url.rstrip('/')}/"), "file_name").alias("url")
    )
    downloads.record_requests(
        urls, input_location(spark, data_dir, "download_manifest")
    )
    landing = input_location(spark, data_dir, "landing_archives")
    landing.make_folder()

    def get_pending_downloads() -> DataFrame:
        downloaded = ingestion.filter_requested_downloads(
            urls, read_input(spark, data_dir, "landing_archives")
        )
        return ingestion.retry_list(
            ingestion.compute_archive_status(urls, inspect_downloads(downloaded))
        )

    downloads.download(get_pending_downloads(), landing, connections, schemes)
    return get_pending_downloads()


def load_bronze(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    pattern: str = "*.json",
    incoming: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Parse the matching bronze files into the raw events table or the incoming events table."""
    lines = read_matching(read_numbered_lines, lake.bronze, pattern)
    events = parse_events(lines).withColumnRenamed("file_name", "source_file")
    return _write_input_table(
        events, data_dir, "incoming_events" if incoming else "raw_events", replace
    )


def list_storage(
    spark: SparkSession, data_dir: str, lake: Lake, replace: bool = False
) -> DataFrame:
    """Write a listing of all files in the lake for the inventory jobs."""
    return _write_input_table(list_files(lake.root), data_dir, "blob_listing", replace)


def _write_input_table(
    rows: DataFrame, data_dir: str, table: str, replace: bool
) -> DataFrame:
    """Write an input table and read it back. Overwriting is opt-in because an existing table may be the only copy."""
    rows.write.parquet(
        input_path(data_dir, table), mode="overwrite" if replace else "errorifexists"
    )
    return read_input(rows.sparkSession, data_dir, table)
