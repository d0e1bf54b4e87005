"""Data quality jobs for the raw event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.quality import audits
from forgelake.silver.loads import load_events
from forgelake.sources.inputs import read_input
from forgelake.sources.lake import Lake


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per source file: kept in silver, dropped for a null event time, or dropped as duplicates."""
    return audits.cleaning_audit(read_input(spark, data_dir, "raw_events"))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated event IDs and the fields that differ between their duplicates."""
    return audits.duplicate_audit(read_input(spark, data_dir, "raw_events"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the flattened columns before cleaning: null count, distinct count and most frequent value."""
    return audits.column_profile(read_input(spark, data_dir, "raw_events"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival lag in hours, to help size the lookback window for reruns."""
    return audits.late_arrival_report(read_input(spark, data_dir, "raw_events"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed outages: ranges of consecutive hours with no source file."""
    return audits.feed_gaps(read_input(spark, data_dir, "raw_events"))


def name_collisions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """List logins and repository names used by multiple IDs, which the leaderboards treat as a single entity."""
    return audits.name_collisions(load_events(spark, data_dir, lake))


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the incoming load and the existing data before merging."""
    return audits.load_drift(
        read_input(spark, data_dir, "raw_events"),
        read_input(spark, data_dir, "incoming_events"),
    )
