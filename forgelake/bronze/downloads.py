"""Download a manifest's archives inside Spark tasks to populate the landing table that ingestion reads."""

from __future__ import annotations

import urllib.request
from collections.abc import Collection
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from forgelake.operators.tasks import Batches, map_batches
from forgelake.sources.locations import Location
from forgelake.sources.schemas import INPUT_TABLES

CONNECTIONS = 16
TIMEOUT_SECONDS = 60
WEB_SCHEMES = ("https", "http")

_ATTEMPT_SCHEMA = pa.schema(
    [
        ("fetch_id", pa.int64()),
        ("file_name", pa.string()),
        ("fetched_at", pa.timestamp("us")),
        ("http_status", pa.int32()),
        ("content", pa.binary()),
    ]
)


def record_requests(urls: DataFrame, manifest: Location) -> None:
    """Append each distinct ``url`` that is not already in the ``manifest`` table."""
    manifest.make_folder()
    existing = manifest.read("parquet", INPUT_TABLES["download_manifest"])
    new_urls = urls.select("url").distinct().join(existing, "url", "left_anti")
    now = lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    requests = new_urls.select(
        _generate_unique_id(existing, "request_id"), "url", now.alias("requested_at")
    )
    manifest.writer(requests).parquet(manifest.path, mode="append")


def download(
    requests: DataFrame,
    landing: Location,
    connections: int = CONNECTIONS,
    schemes: Collection[str] = WEB_SCHEMES,
) -> DataFrame:
    """Fetch each distinct ``url`` once, append the attempts to the ``landing`` table, and return that table.

    A failed download is recorded with null content and never fails the job. To retry, pass the retry list from a
    reconciliation. ``connections`` sets the number of tasks, which caps concurrent requests to the server. URLs
    whose scheme is not in ``schemes`` fail, which prevents a manifest from reading an executor's local files.
    """
    landing.make_folder()
    schema = INPUT_TABLES["landing_archives"]
    urls = requests.select("url").distinct().repartition(connections, "url")
    urls_with_ids = urls.select(
        _generate_unique_id(landing.read("parquet", schema), "fetch_id"), "url"
    )
    attempts = map_batches(
        urls_with_ids, partial(_fetch_all, tuple(schemes)), _ATTEMPT_SCHEMA
    )
    # By default Parquet buffers 100 rows in memory before its first page size check.
    writer = landing.writer(attempts).option("parquet.page.size.row.check.min", 1)
    writer.parquet(landing.path, mode="append", compression="none")
    return landing.read("parquet", schema)


def _generate_unique_id(existing: DataFrame, id_column: str) -> Column:
    """Generate a unique ID for each row, greater than every existing value of ``id_column``."""
    max_id = existing.agg(F.max(id_column)).first()[0] or 0
    return (monotonically_increasing_id() + max_id + 1).alias(id_column)


def _fetch_all(schemes: Collection[str], batches: Batches) -> Batches:
    for batch in batches:
        for request in batch.to_pylist():
            status, content = _fetch(request["url"], schemes)
            attempt = {
                "fetch_id": request["fetch_id"],
                "file_name": request["url"].rpartition("/")[2],
                "fetched_at": datetime.now(timezone.utc),
                "http_status": status,
                "content": content,
            }
            yield pa.RecordBatch.from_pylist([attempt], _ATTEMPT_SCHEMA)


def _fetch(url: str, schemes: Collection[str]) -> tuple[int | None, bytes | None]:
    try:
        if urlsplit(url).scheme not in schemes:
            return None, None
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None
