"""Explicit DDL schemas, which avoid a schema inference pass and ensure rare fields are always present."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import StructType

PUSH = "PushEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
PULL_REQUEST = "PullRequestEvent"
PULL_REQUEST_REVIEW = "PullRequestReviewEvent"
ISSUE = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"

COMMIT_SCHEMA = (
    "struct<sha string, author struct<email string, name string>, message string>"
)

EVENT_SCHEMA = f"""
    id string,
    type string,
    actor struct<id bigint, login string, display_login string>,
    repo struct<id bigint, name string>,
    payload struct<
        push_id bigint,
        commits array<{COMMIT_SCHEMA}>,
        ref string,
        action string,
        number bigint,
        forkee struct<id bigint, full_name string>
    >,
    public boolean,
    created_at string
"""

# The event schema plus the source file and line number.
LOADED_EVENT_SCHEMA = f"{EVENT_SCHEMA}, source_file string, line_no bigint"

FLAT_EVENT_SCHEMA = f"""
    event_id string,
    event_type string,
    actor_id bigint,
    actor_login string,
    actor_display_login string,
    repo_id bigint,
    repo_name string,
    event_time string,
    is_public boolean,
    push_id bigint,
    commits array<{COMMIT_SCHEMA}>
"""

BLOB_LISTING_SCHEMA = "blob_name string, size_bytes bigint, modified_at timestamp_ntz"

INPUT_TABLES = {
    "raw_events": LOADED_EVENT_SCHEMA,
    "incoming_events": LOADED_EVENT_SCHEMA,
    "bronze_lines": "file_name string, line_no bigint, line_text string",
    "download_manifest": "request_id bigint, url string, requested_at timestamp_ntz",
    "landing_archives": (
        "fetch_id bigint, file_name string, fetched_at timestamp_ntz, http_status int, content binary"
    ),
    "blob_listing": BLOB_LISTING_SCHEMA,
    "login_labels": "login string, is_automated boolean, labelled_at timestamp_ntz",
}


def prune_schema(schema: StructType, field_paths: Collection[str]) -> StructType:
    """Prune a schema to the given dotted field paths, so that Parquet scans read only those columns."""
    pruned_schema = StructType()
    for field in schema:
        nested_paths = [
            path.removeprefix(f"{field.name}.")
            for path in field_paths
            if path.startswith(f"{field.name}.")
        ]
        if field.name in field_paths:
            pruned_schema.add(field)
        elif nested_paths:
            pruned_schema.add(field.name, prune_schema(field.dataType, nested_paths))
    return pruned_schema
