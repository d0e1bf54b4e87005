"""Read and write bronze files, which contain newline-delimited JSON events.

A bronze file is either a single file written by ingestion, or a ``file_name=<name>`` partition directory written
by Spark, whose part files are ordered by name. The readers in this module support both layouts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from forgelake.functions.json_text import parse_object, parse_object_permissive
from forgelake.functions.text import (
    PLACEHOLDER_SUFFIX,
    is_placeholder,
    last_path_segment,
)
from forgelake.sources.locations import Location, get_input_files
from forgelake.sources.schemas import COMMIT_SCHEMA, EVENT_SCHEMA
from forgelake.sources.scratch import materialize, snapshot

# Matches the optional chunk number and the extension after the date and hour in an hourly file name.
HOURLY_FILE_SUFFIX_PATTERN = r"(?:_[0-9]+)?\.json"

BYTE_ORDER_MARK = "\ufeff"

_GLOB_AS_REGEX = {"*": ".*", "?": ".", "{": "(?:", "}": ")"}
_PARTS_PREFIX = "file_name="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LINE_SCHEMA = "line_text string"
_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def write_lines(lines_df: DataFrame, folder: Location) -> None:
    """Write rows of ``file_name``, ``line_no`` and ``line_text`` as bronze files.

    Dynamic partition overwrite replaces only previously written files with the same names. Lines are
    range-partitioned, so a large file is written as multiple part files in parallel.
    """
    sorted_df = (
        lines_df.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line_text")
    )
    writer = (
        folder.writer(sorted_df)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("file_name").text(folder.path, compression="none")


def read_lines(folder: Location, entries: Sequence[str] | None = None) -> DataFrame:
    """Read ``file_name`` and ``line_text`` from all bronze files in a folder, or from the given entries or globs."""
    return _with_file_name(folder.read("text", _LINE_SCHEMA, entries, **_TEXT_OPTIONS))


def read_lines_with_position(folder: Location) -> DataFrame:
    """Like :func:`read_lines`, with physical file metadata in ``stored`` and a ``position`` lowest on its first line."""
    file_metadata = struct("_metadata.file_path", "_metadata.file_size").alias("stored")
    position = when(
        col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    ).alias("position")
    return _with_file_name(
        folder.read("text", _LINE_SCHEMA, **_TEXT_OPTIONS), file_metadata, position
    )


def has_skipped_bom() -> Column:
    """Return an aggregate over one ``stored`` file's lines that checks whether Spark skipped a leading BOM."""
    unread_bytes = col("stored.file_size") - F.sum(octet_length("line_text") + 1)
    # The last line may have no trailing newline.
    return unread_bytes.isin(2, 3) & ~col("stored.file_path").endswith(".gz")


def read_lines_preserving_bom(folder: Location) -> DataFrame:
    """Like :func:`read_lines`, but preserve byte order marks. Detecting them from file sizes takes an extra pass."""
    lines_df = read_lines_with_position(folder)
    file_stats_df = lines_df.groupBy("stored").agg(
        F.min("position").alias("first"), has_skipped_bom().alias("is_marked")
    )
    bom_files = snapshot(file_stats_df.filter("is_marked"), count=count("*"))
    if bom_files.figures["count"]:
        bom = when(col("position") == col("first"), BYTE_ORDER_MARK)
        lines_df = lines_df.join(bom_files.rows, "stored", "left").withColumn(
            "line_text", concat_ws("", bom, "line_text")
        )
    return lines_df.select("file_name", "line_text")


def read_numbered_lines(
    folder: Location, entries: Sequence[str] | None = None
) -> DataFrame:
    """Like :func:`read_lines`, with a 1-based ``line_no`` within each file.

    Large files are still read in parallel splits. Only per-split line counts are combined to compute the offsets.
    """
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    text_df = folder.read("text", _LINE_SCHEMA, entries, **_TEXT_OPTIONS)
    lines_df = materialize(
        _with_file_name(text_df, split).withColumn(
            "position", monotonically_increasing_id()
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("lines")
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.min("position").alias("first_position"))
        .select("split", (lines_before + 1 - col("first_position")).alias("shift"))
    )
    return lines_df.join(offsets_df, "split").selectExpr(
        "file_name", "position + shift AS line_no", "line_text"
    )


def stream_lines(folder: Location, files_per_batch: int) -> DataFrame:
    """Like :func:`read_lines`, as a stream that picks up files as they arrive."""
    return _with_file_name(
        folder.stream(
            "text",
            _LINE_SCHEMA,
            **_TEXT_OPTIONS,
            maxFilesPerTrigger=str(files_per_batch),
        )
    )


def parse_events(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the parsed event fields, dropping lines that are not a single JSON object.

    Missing or mistyped fields become null without dropping the event; numbers are accepted in string fields.
    Valid lines are parsed once, and only suspect lines fall back to the slower, permissive parser.
    """
    line = col("line_text")
    schema = StructType.fromDDL(EVENT_SCHEMA)
    # Spark coerces any JSON value in a string field to a string, so reparse lines where that may have happened.
    valid_events = F.filter(
        array(parse_object(line, EVENT_SCHEMA)),
        lambda event: ~_may_be_coerced_string(event, schema),
    )
    # Parse commits as variants first so that one malformed element doesn't null out the whole array.
    permissive_event = parse_object_permissive(
        line,
        EVENT_SCHEMA.replace(COMMIT_SCHEMA, "variant").replace("string", "variant"),
    )
    variant_events = array(
        permissive_event.try_cast(
            f"struct<{EVENT_SCHEMA.replace('string', 'variant')}>"
        )
    )
    event = coalesce(
        get(valid_events, 0),
        transform(variant_events, lambda event: _variants_to_strings(event, schema))[0],
    )
    # The generator blocks predicate pushdown, which would make downstream filters parse each line again.
    return lines_df.select("*", inline(array_compact(array(event)))).drop("line_text")


def read_events(folder: Location, entries: Sequence[str] | None = None) -> DataFrame:
    """Read nested events and their ``file_name`` from bronze files. Large files are split across tasks."""
    return parse_events(read_lines(folder, entries))


def read_matching(
    reader: Callable[[Location, Sequence[str]], DataFrame],
    folder: Location,
    pattern: str,
) -> DataFrame:
    """Apply ``reader`` to the bronze files, in either layout, whose names match a glob."""
    entries = [
        entry
        for entry in (pattern, f"{_PARTS_PREFIX}{pattern}")
        if folder.count_matches(entry)
    ]

    def glob_token_to_regex(token: re.Match[str]) -> str:
        if token[0].startswith("["):
            return token[0].replace("[!", "[^")
        return (
            "|"
            if token["comma"]
            else _GLOB_AS_REGEX.get(token[0], re.escape(token[0][-1]))
        )

    # Recheck the file name because a wildcard may have matched the partition directory's prefix instead.
    name_regex = re.sub(
        r"\[[^]]+]|(?P<comma>,(?=[^{]*}))|\\?.",
        glob_token_to_regex,
        pattern.rpartition("/")[2],
    )
    return reader(folder, entries).filter(
        col("file_name").rlike(rf"(?s)^{name_regex}\z")
    )


def list_hourly_entries(
    folder: Location, days: Iterable[date], hours: Iterable[int]
) -> list[str]:
    """List the bronze folder entries for the given days and hours."""
    day_strings = [day.isoformat() for day in days]
    hour_strings = [str(hour) for hour in hours]
    stem_pattern = f"(?:{'|'.join(day_strings)})-(?:{'|'.join(hour_strings)})"
    entry_regex = re.compile(
        f"(?:{_PARTS_PREFIX})?{stem_pattern}{HOURLY_FILE_SUFFIX_PATTERN}"
    )
    candidates = folder.glob(
        f"*{{{','.join(day_strings)}}}-{{{','.join(hour_strings)}}}[_.]*"
    )
    return [entry for entry in candidates if entry_regex.fullmatch(entry)]


def file_names(lines_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each input file Spark listed for ``lines_df``, including empty files."""
    uris_df = lines_df.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(get_input_files(lines_df), pa.string())})
    )
    names_df = uris_df.select(_file_name(_unescape(col("uri"))).alias("file_name"))
    return names_df.filter(~is_placeholder(col("file_name")))


def _may_be_coerced_string(value: Column, data_type: DataType) -> Column:
    """Check whether any string in ``value`` may have been coerced from an object, array or boolean. Never null."""
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            (
                _may_be_coerced_string(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda item: _may_be_coerced_string(item, data_type.elementType)
        ).eqNullSafe(True)
    if isinstance(data_type, StringType):
        return value.rlike(r"^(?:[\[{]|true$|false$)").eqNullSafe(True)
    return lit(False)


def _variants_to_strings(value: Column, data_type: DataType) -> Column:
    """Recursively cast variants in declared string fields to strings. Objects, arrays and booleans become null."""
    if isinstance(data_type, StructType):
        fields = (
            _variants_to_strings(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _variants_to_strings(item, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        return when(
            ~schema_of_variant(value).rlike("^(OBJECT|ARRAY|BOOLEAN)"),
            value.try_cast(data_type),
        )
    return value


def _with_file_name(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    uri = col("_metadata.file_path")
    in_placeholder = is_placeholder(uri) | uri.contains(f"{PLACEHOLDER_SUFFIX}/part-")
    return text_df.filter(~in_placeholder).select(
        _file_name(_unescape(uri)).alias("file_name"), "line_text", *extra_cols
    )


def _file_name(path: Column) -> Column:
    """Extract the logical bronze file name from the path of a single file or part file."""
    parent = substring_index(substring_index(path, "/", -2), "/", 1)
    partition_value = substr(parent, lit(len(_PARTS_PREFIX) + 1))
    return (
        when(~parent.startswith(_PARTS_PREFIX), last_path_segment(path))
        .when(partition_value == _NULL_PARTITION, "")
        .otherwise(_unescape(partition_value))
    )


def _unescape(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), coalesce(decoded, text)).otherwise(text)
