"""Post-load checks for storage access and file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, substring, when

from forgelake.functions.checksums import checksum
from forgelake.functions.json_text import is_json_object
from forgelake.functions.text import is_blank, is_placeholder, to_megabytes
from forgelake.sources.event_files import (
    file_names,
    has_skipped_bom,
    read_lines_with_position,
)
from forgelake.sources.lake import ValidationError
from forgelake.sources.locations import Location
from forgelake.sources.tables import Table

PREVIEW_LINES = 3
PREVIEW_WIDTH = 100

_LINE_KINDS = ("blank", "object", "bad")


def verify_files(folder: Location) -> DataFrame:
    """Return the size and the blank, JSON object and bad line counts of each bronze file, including empty files.

    Sizes come from the scan that reads the lines. A first line with a byte order mark is invalid JSON, so it is bad.
    """
    lines = read_lines_with_position(folder)
    line = col("line_text")
    kind = col("kind")
    first_line_kind = F.min(col("position") * len(_LINE_KINDS) + kind) % len(
        _LINE_KINDS
    )

    def count_lines(name: str) -> Column:
        has_bom_line = has_skipped_bom() & (first_line_kind == _LINE_KINDS.index(name))
        return (
            count_if(kind == _LINE_KINDS.index(name)) - has_bom_line.cast("int")
        ).alias(f"{name}_lines")

    partial_counts = (
        lines.withColumn(
            "kind", when(is_blank(line), 0).when(is_json_object(line), 1).otherwise(2)
        )
        .groupBy("file_name", "stored")
        .agg(
            count("*").alias("line_count"), count_lines("blank"), count_lines("object")
        )
    )
    count_columns = ("line_count", "blank_lines", "object_lines")
    return (
        partial_counts.unionByName(file_names(lines), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.sum("stored.file_size").alias("size_bytes"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .fillna(0)
        .select(
            "file_name",
            "size_bytes",
            to_megabytes(col("size_bytes")).alias("size_mb"),
            *count_columns,
        )
        .withColumn("bad_lines", expr("line_count - blank_lines - object_lines"))
        .withColumn("is_valid", (col("bad_lines") == 0) & (col("object_lines") > 0))
    )


def preview_first_file(
    lines: DataFrame, max_lines: int = PREVIEW_LINES, width: int = PREVIEW_WIDTH
) -> DataFrame:
    """Take the first lines of the first file by name, drop blank ones and truncate the rest to ``width``."""
    first_file = (
        lines.filter(~is_placeholder(col("file_name")))
        .select(F.min("file_name"))
        .scalar()
    )
    return (
        lines.filter(col("file_name") == first_file)
        .orderBy("line_no")
        .limit(max_lines)
        .filter(~is_blank(col("line_text")))
        .select(
            "file_name", "line_no", substring("line_text", 1, width).alias("preview")
        )
    )


def write_and_verify(df: DataFrame, target: Location) -> DataFrame:
    """Write ``df`` as Parquet, read it back to verify the row count and checksum, and return the stored rows."""
    stored = Table(target).write(df)
    expected, actual = (
        side.agg(count("*"), checksum(*df.columns)).first() for side in (df, stored)
    )
    if expected != actual:
        raise ValidationError(
            f"{target.path} gave back other rows than were written: {actual} for {expected}."
        )
    return stored
