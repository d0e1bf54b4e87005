"""Ingest the archives requested in the manifest from the landing table into the bronze layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    replace,
    struct,
    when,
)

from forgelake.bronze.archives import inspect_downloads, publish
from forgelake.functions.text import last_path_segment
from forgelake.functions.times import leading_date
from forgelake.operators.joins import broadcast_if_small
from forgelake.sources.lake import Lake
from forgelake.sources.scratch import WorkFolder, snapshot
from forgelake.sources.tables import Table

STORED = "stored"
BROKEN = "broken"
MISSING = "missing"

# Broadcast overhead per request, excluding the archive name.
_BYTES_PER_REQUEST = 48


def compute_archive_status(manifest: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return one row per archive name in the manifest or in the output of :func:`inspect_downloads`.

    ``requests`` and ``attempts`` count the archive's rows in the respective inputs. ``status`` is 'stored' if any
    download is valid, 'broken' if all are invalid, and 'missing' if there are none. ``chosen`` describes the latest
    valid download. If there isn't one, ``error`` gives the latest failure reason.
    """
    valid_download = when(
        col("sha256").isNotNull(),
        struct("fetch_id", "size_bytes", "line_count", "sha256", "draft"),
    )
    archives = (
        _select_requests(manifest)
        .unionByName(inspections, allowMissingColumns=True)
        .groupBy("archive")
        .agg(
            count("url").alias("requests"),
            F.min("url").alias("url"),
            count("fetch_id").alias("attempts"),
            F.max(valid_download).alias("chosen"),
            max_by("error", "fetch_id").alias("error"),
        )
    )
    failed = col("chosen").isNull()
    return archives.withColumns(
        {
            "status": when(~failed, STORED)
            .when(col("attempts") > 0, BROKEN)
            .otherwise(MISSING),
            "error": when(failed, coalesce("error", lit("No download has landed"))),
        }
    )


def ingest(manifest: DataFrame, landing: DataFrame, lake: Lake) -> DataFrame:
    """Decompress the latest valid download of each requested archive into bronze, skipping failed archives.

    Returns the log written to ``ops/ingest_log``: one row per requested archive, with its ``stored_as`` file name or
    failure reason. Idempotent: rerunning after a complete or partial run produces the same files.
    """
    lake.create_layers()
    is_stored = col("status") == STORED
    bronze_name = when(is_stored, replace("archive", lit(".gz")))
    stored_as = _sanitize_file_name(col("bronze_name"))
    with WorkFolder(lake.ops / "drafts") as staging:
        status = compute_archive_status(
            manifest,
            inspect_downloads(
                filter_requested_downloads(manifest, landing), staging.location
            ),
        )
        log = snapshot(
            status.select(
                "archive",
                "status",
                "attempts",
                bronze_name.alias("bronze_name"),
                "chosen.*",
                "error",
            ),
            succeeded=count_if(is_stored),
            failed=count_if(~is_stored),
            total=count("*"),
        )
        # If two archives map to the same file name, keep the latest download.
        selected_files = (
            log.rows.filter(is_stored)
            .groupBy(stored_as.alias("stored_as"))
            .agg(max_by("draft", "fetch_id").alias("draft"))
        )
        publish(selected_files, staging.location, lake.bronze)

    lake.report("ingest", log.figures)
    return Table(lake.ops / "ingest_log").write(
        log.rows.drop("draft").withColumn("stored_as", stored_as)
    )


def retry_list(status: DataFrame) -> DataFrame:
    """Return the requested archives that need a retry, given the output of :func:`compute_archive_status`."""
    needs_retry = (col("requests") > 0) & (col("status") != STORED)
    return status.filter(needs_retry).select(
        "archive", "url", "status", "attempts", "error"
    )


def reconcile(status: DataFrame) -> DataFrame:
    """Count requests by outcome, plus downloaded but unrequested archives, for each date in the archive names."""

    def count_requests(outcome: str) -> Column:
        return F.sum(when(col("status") == outcome, col("requests")).otherwise(0))

    return status.groupBy(leading_date(col("archive")).alias("file_date")).agg(
        F.sum("requests").alias("requested"),
        count_requests(STORED).alias("succeeded"),
        count_requests(BROKEN).alias("broken"),
        count_requests(MISSING).alias("missing"),
        count_if(col("requests") == 0).alias("unrequested"),
    )


def filter_requests_since(manifest: DataFrame, first_day: date) -> DataFrame:
    """Return the requests whose archive name starts with a date on or after ``first_day``."""
    return manifest.filter(leading_date(last_path_segment(col("url"))) >= first_day)


def filter_requested_downloads(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Return the downloads in the manifest. Content is only shuffled if the manifest is too large to broadcast."""
    names = _select_requests(manifest).select(col("archive").alias("file_name"))
    size_bytes = (
        names.agg(F.sum(octet_length("file_name") + _BYTES_PER_REQUEST)).first()[0] or 0
    )
    return landing.join(broadcast_if_small(names, size_bytes), "file_name", "left_semi")


def _select_requests(manifest: DataFrame) -> DataFrame:
    return manifest.select(last_path_segment(col("url")).alias("archive"), "url")


def _sanitize_file_name(name: Column) -> Column:
    """Escape file names that Spark can't read: hidden names, empty names and names containing a colon."""
    return replace(regexp_replace(name, r"^(?=[._]|\z)", "~"), lit(":"), lit("%3A"))
