"""Jobs that ingest, inventory and validate the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelake.bronze import compaction, ingestion, inventory, quarantine, verification
from forgelake.bronze.archives import inspect_downloads
from forgelake.bronze.evolving_table import EvolvingTable
from forgelake.bronze.schema_discovery import discover_fields
from forgelake.sources.event_files import read_events, read_matching
from forgelake.sources.inputs import prepare_bronze_folder, bronze_lines, read_input
from forgelake.sources.lake import Lake
from forgelake.sources.scratch import materialize
from forgelake.sources.tables import Table


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Extract the requested archives, optionally from a start date, skipping missing or corrupt downloads."""
    manifest, landing = (
        read_input(spark, data_dir, table)
        for table in ("download_manifest", "landing_archives")
    )
    if first_day:
        manifest = ingestion.filter_requests_since(manifest, first_day)
    return ingestion.ingest(manifest, landing, lake or Lake.fresh(spark)).drop(
        "fetch_id", "error", "stored_as"
    )


def ingest_reconciliation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Reconcile the download manifest with the landed archives per day, and write the retry list."""
    lake = lake or Lake.fresh(spark)
    manifest, landing = (
        read_input(spark, data_dir, table)
        for table in ("download_manifest", "landing_archives")
    )
    status = materialize(
        ingestion.compute_archive_status(manifest, inspect_downloads(landing))
    )
    Table(lake.ops / "retry_list").write(ingestion.retry_list(status))
    return ingestion.reconcile(status)


def landing_manifest_coverage(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 2, 11),
    hours: Sequence[int] = inventory.ALL_HOURS,
) -> DataFrame:
    """List the hourly archives in a date range and flag those missing from bronze."""
    manifest = inventory.build_hourly_manifest(spark, first_day, last_day, hours)
    return inventory.compute_coverage(
        manifest, read_input(spark, data_dir, "blob_listing")
    )


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the three layers exist in storage, and report each one's file count and total size."""
    return inventory.layer_summary(read_input(spark, data_dir, "blob_listing"))


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze layer's files with their sizes."""
    return inventory.list_bronze_files(read_input(spark, data_dir, "blob_listing"))


def bronze_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total size of the bronze layer."""
    return inventory.totals(bronze_inventory(spark, data_dir))


def bronze_preview(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Preview the first lines of the first bronze file."""
    return verification.preview_first_file(bronze_lines(spark, data_dir, lake))


def bronze_verify(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the size of each bronze file and verify that its lines are JSON objects."""
    lake = lake or Lake.fresh(spark)
    folder = prepare_bronze_folder(spark, data_dir, lake)
    file_stats = Table(lake.ops / "bronze_verification").write(
        verification.verify_files(folder)
    )
    lake.report("bronze_verify", inventory.totals(file_stats).first().asDict())
    return file_stats


def scan_raw_events(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    pattern: str = "*.json",
) -> DataFrame:
    """Read the bronze files that match a pattern as nested events, with the declared schema."""
    folder = prepare_bronze_folder(spark, data_dir, lake or Lake.fresh(spark))
    return read_matching(read_events, folder, pattern)


def infer_event_schema(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Discover the fields in the bronze files, including those that appear later or change type."""
    return discover_fields(bronze_lines(spark, data_dir, lake))


def evolving_schema_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load bronze day by day into a typed table with schema evolution, and profile each day."""
    table = EvolvingTable((lake or Lake.fresh(spark)).silver / "all_fields")
    table.load(bronze_lines(spark, data_dir, lake))
    return table.profile()


def bronze_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate bronze lines against the event schema and quarantine invalid ones with a rejection reason."""
    lake = lake or Lake.fresh(spark)
    result = quarantine.validate_and_route_lines(
        bronze_lines(spark, data_dir, lake), lake.silver / "checked_lines"
    )
    lake.report("bronze_quarantine", result.counts)
    return result.quarantined


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    file_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the hourly bronze files into a few compressed files per day, preserving every line."""
    lake = lake or Lake.fresh(spark)
    return compaction.compact(
        prepare_bronze_folder(spark, data_dir, lake),
        lake.root / "bronze_daily",
        file_bytes,
    )


def parquet_roundtrip(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the incoming events to the lake and read them back to verify that the storage and its options work."""
    lake = lake or Lake.fresh(spark)
    return verification.write_and_verify(
        read_input(spark, data_dir, "incoming_events"), lake.ops / "storage_check"
    )
