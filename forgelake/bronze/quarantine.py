"""Quarantine bronze lines that aren't valid events, recording a rejection reason for each."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, schema_of_variant, when

from forgelake.functions.json_text import is_json_object, is_json_value, parse_object
from forgelake.functions.text import is_blank, is_placeholder
from forgelake.functions.times import parse_instant
from forgelake.sources.lake import ValidationError
from forgelake.sources.locations import Location

# Spark coerces any JSON value to a string, so the text fields are read as variants and type-checked afterwards.
_TEXT_FIELDS = ("id", "type", "created_at")
_CHECKED_FIELDS = """
    id variant,
    type variant,
    created_at variant,
    actor struct<id bigint>,
    repo struct<id bigint>,
    payload struct<push_id bigint, commits array<string>>,
    public boolean
"""


@dataclass(frozen=True)
class QuarantineResult:
    """The two output tables and the counts of accepted, quarantined and skipped lines."""

    accepted: DataFrame
    quarantined: DataFrame
    counts: dict[str, int]


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the line's first failed check, or null for a valid event. Valid lines are parsed only once."""
    line, event = col("line_text"), col("event")
    text_fields = {name: event[name].cast("string") for name in _TEXT_FIELDS}
    type_mismatches = [
        ~schema_of_variant(event[name]).isin("STRING", "VOID") for name in _TEXT_FIELDS
    ]
    parse_error = when(is_json_object(line), "wrong_type").when(
        is_json_value(line), "not_object"
    )
    reason = (
        when(event.isNull(), parse_error.otherwise("not_json"))
        .when(reduce(or_, type_mismatches), "wrong_type")
        .when(text_fields["id"].isNull(), "no_id")
        .when(text_fields["created_at"].isNull(), "no_time")
        .when(parse_instant(text_fields["created_at"]).isNull(), "bad_time")
    )
    return (
        lines.withColumn("event", parse_object(line, _CHECKED_FIELDS))
        .withColumn("reason", reason)
        .drop("event")
    )


def validate_and_route_lines(lines: DataFrame, target: Location) -> QuarantineResult:
    """Write valid lines to partition ``verdict=accepted`` and invalid ones to ``verdict=quarantined`` in ``target``.

    Both are written in one pass. Placeholders and blank lines are skipped. Raises if the row counts don't reconcile.
    """
    classified = with_rejection_reason(lines.filter(~_is_skipped())).select(
        "file_name",
        "line_no",
        "reason",
        "line_text",
        when(col("reason").isNull(), "accepted")
        .otherwise("quarantined")
        .alias("verdict"),
    )
    writer = target.writer(classified).option("partitionOverwriteMode", "static")
    writer.parquet(target.path, mode="overwrite", partitionBy="verdict")
    stored = target.read("parquet", classified.schema)

    expected = lines.select(
        when(_is_skipped(), "skipped").otherwise("due").alias("verdict")
    )
    verdict_counts = dict(
        stored.select("verdict").union(expected).groupBy("verdict").count().collect()
    )
    counts = {
        verdict: verdict_counts.get(verdict, 0)
        for verdict in ("accepted", "quarantined", "skipped")
    }
    if counts["accepted"] + counts["quarantined"] != verdict_counts.get("due", 0):
        raise ValidationError(
            f"The lines in {target.path} don't add up to the input: {verdict_counts}."
        )

    def read_partition(verdict: str) -> DataFrame:
        return stored.filter(col("verdict") == verdict).drop("verdict")

    return QuarantineResult(
        read_partition("accepted").drop("reason"), read_partition("quarantined"), counts
    )


def _is_skipped() -> Column:
    return is_placeholder(col("file_name")) | is_blank(col("line_text"))
