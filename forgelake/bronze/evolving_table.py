"""A typed table of every bronze field, with schema evolution for added fields, dropped fields and type changes.

Each day is a Parquet partition with one column per field and type seen that day, so loading one day never rewrites
another. The table's schema is resolved on read by merging the schemas of all partitions.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    to_json,
    when,
)

from forgelake.functions.json_text import is_json_object
from forgelake.functions.text import is_placeholder
from forgelake.functions.times import leading_date
from forgelake.operators.tasks import Batches, map_batches
from forgelake.sources.locations import Location
from forgelake.sources.scratch import WorkFolder, shared_folder, snapshot
from forgelake.sources.tables import (
    Day,
    Table,
    day_partition_location,
    day_partition_filter,
)

_VALUES_SCHEMA = pa.schema([("values", pa.map_(pa.string(), pa.string()))])
_NATIVE_TYPES = ("bigint", "boolean", "string")


@dataclass(frozen=True)
class Field:
    """A JSON field, with its dotted ``path`` and its observed value types (``kinds``)."""

    path: str
    kinds: frozenset[str]

    @property
    def data_type(self) -> str:
        """The resolved type: the only observed type, 'double' for a mix of numeric types, or otherwise 'mixed'."""
        if len(self.kinds) == 1:
            return min(self.kinds)
        return "double" if self.kinds == {"bigint", "double"} else "mixed"

    def value(self) -> Column:
        """Coalesce the field's per-type columns into ``data_type``. Arrays and mixed values are JSON strings."""
        columns = {
            kind: col(_column_name(kind, self.path)) for kind in sorted(self.kinds)
        }
        if self.data_type == "mixed" and "string" in columns:
            quoted = regexp_replace(to_json(array(columns["string"])), r"^\[|]\z", "")
            columns["string"] = when(columns["string"].isNotNull(), quoted)
        spark_type = (
            "string" if self.data_type in ("array", "mixed") else self.data_type
        )
        return coalesce(*(column.cast(spark_type) for column in columns.values()))


@dataclass(frozen=True)
class EvolvingTable:
    """A table of flattened bronze records, partitioned by ``file_date``."""

    location: Location

    def load(self, lines: DataFrame) -> None:
        """Stage the lines that are JSON objects once, partitioned by day, then load each day in date order."""
        records = lines.filter(
            ~is_placeholder(col("file_name")) & is_json_object(col("line_text"))
        )
        dated_records = records.select(
            "line_text", leading_date(col("file_name")).alias("file_date")
        )
        with WorkFolder(shared_folder(self.location.spark)) as staging:
            staged = Table(staging.location / "lines", day_column="file_date").write(
                dated_records
            )
            for (day,) in (
                staged.select("file_date").distinct().orderBy("file_date").collect()
            ):
                self.load_day(
                    day, staged.filter(day_partition_filter("file_date", [day]))
                )

    def load_day(self, day: Day, records: DataFrame) -> None:
        """Overwrite a day's partition with ``records``. Numbers other than 64-bit integers are stored as raw text."""
        flat = snapshot(
            map_batches(records.select("line_text"), _flatten_records, _VALUES_SCHEMA)
        )
        names = sorted(
            row[0]
            for row in flat.rows.select(explode(map_keys("values")))
            .distinct()
            .collect()
        )
        columns = (
            f"CAST(try_element_at(values, '{name}') AS {_stored_type(name)}) AS {name}"
            for name in names
        )
        # Parquet requires at least one column, even if no record has any fields.
        Table(day_partition_location(self.location, "file_date", day)).write(
            flat.rows.selectExpr("true AS loaded", *columns)
        )
        flat.discard()

    def read(self) -> DataFrame:
        """Return ``file_date`` and one column per field across all partitions, named by its path."""
        stored, fields = self._stored()
        return stored.select(
            "file_date", *(field.value().alias(field.path) for field in fields)
        )

    def profile(self) -> DataFrame:
        """Return the data type, row count, non-null count and distinct count for each day and column."""
        stored, fields = self._stored()
        values = array(*(field.value().cast("string") for field in fields)).cast(
            "array<string>"
        )
        column_stats = (
            stored.select(
                col("file_date").alias("day"),
                posexplode(values).alias("place", "value"),
            )
            .filter(col("value").isNotNull())
            .groupBy("day", "place")
            .agg(
                count("*").alias("filled_rows"),
                count_distinct("value").alias("distinct_values"),
            )
        )
        columns_json = json.dumps(
            [
                {"column_name": field.path, "data_type": field.data_type}
                for field in fields
            ]
        )
        columns = from_json(
            lit(columns_json), "array<struct<column_name string, data_type string>>"
        )
        return (
            stored.groupBy("file_date")
            .agg(count("*").alias("row_count"))
            .select("*", posexplode(columns).alias("number", "column"))
            .join(column_stats, expr("file_date <=> day AND number = place"), "left")
            .fillna(0)
            .select(
                "file_date", "column.*", "row_count", "filled_rows", "distinct_values"
            )
            .withColumn(
                "distinct_values",
                when(col("data_type").isin(*_NATIVE_TYPES), col("distinct_values")),
            )
        )

    def _stored(self) -> tuple[DataFrame, list[Field]]:
        if not self.location.exists():
            return (
                self.location.spark.sql(
                    "SELECT CAST(NULL AS date) AS file_date LIMIT 0"
                ),
                [],
            )
        stored = self.location.read("parquet", mergeSchema="true")
        kinds_by_path = defaultdict(set)
        for name in stored.drop("loaded", "file_date").columns:
            kind, _, path = name.partition("_")
            kinds_by_path[unquote(path.replace("_", "%"))].add(kind)
        fields = [
            Field(path, frozenset(kinds))
            for path, kinds in sorted(kinds_by_path.items())
        ]
        return stored.withColumn("file_date", col("file_date").cast("date")), fields


class _RawNumber(str):
    """The original text of a JSON number."""


def _column_name(kind: str, path: str) -> str:
    """Encode a type and path as a SQL-safe column name that stays unique despite Spark's case insensitivity."""
    encoded = path.encode(errors="replace")
    return f"{kind}_{re.sub(rb'[^a-z0-9]', lambda match: b'_%02x' % match[0][0], encoded).decode()}"


def _stored_type(column_name: str) -> str:
    kind = column_name.partition("_")[0]
    return kind if kind in _NATIVE_TYPES else "string"


def _flatten_records(batches: Batches) -> Batches:
    parse = json.JSONDecoder(parse_int=_RawNumber, parse_float=_RawNumber).decode
    get_column_name = cache(_column_name)
    for batch in batches:
        leaves = (
            dict(_iter_leaves(parse(line), ""))
            for line in batch["line_text"].to_pylist()
        )
        rows = [
            [
                (get_column_name(kind, path), text)
                for path, (kind, text) in record.items()
            ]
            for record in leaves
        ]
        yield pa.record_batch([rows], _VALUES_SCHEMA)


def _iter_leaves(
    record: dict[str, Any], prefix: str
) -> Iterator[tuple[str, tuple[str, str]]]:
    """Recursively yield ``(path, (kind, text))`` for each value that is neither null nor an object."""
    for key, value in record.items():
        if isinstance(value, dict):
            yield from _iter_leaves(value, f"{prefix}{key}.")
        elif isinstance(value, _RawNumber):
            is_integer = (
                len(value) <= 20
                and value.lstrip("-").isdigit()
                and -(2**63) <= int(value) < 2**63
            )
            yield prefix + key, ("bigint" if is_integer else "double", str(value))
        elif isinstance(value, str):
            yield prefix + key, (
                "string",
                value.encode(errors="backslashreplace").decode(),
            )
        elif value is not None:
            yield prefix + key, (
                "array" if isinstance(value, list) else "boolean",
                _to_json(value),
            )


def _to_json(value: Any) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_to_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{_to_json(member)}" for key, member in value.items()
            )
            + "}"
        )
    return str(value) if isinstance(value, _RawNumber) else json.dumps(value)
