"""Discover every field in bronze to detect schema drift: new fields and type changes."""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, regexp_replace

from forgelake.functions.json_text import is_json_object
from forgelake.functions.text import is_placeholder
from forgelake.functions.times import leading_date
from forgelake.operators.tasks import Batches, map_batches

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Captures a key in full, but only the quotes of a string value.
_KEY_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
# Matches from the end of the previous match through the next number outside a string.
_UP_TO_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)-?\d[\d.eE+-]*+'

_JSON_TYPES = {
    tuple: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}

_FIELDS_TYPE = pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())]))
_SHAPE_FIELDS_SCHEMA = pa.schema(
    [("records", pa.int64()), ("first_date", pa.date32()), ("fields", _FIELDS_TYPE)]
)


def discover_fields(lines: DataFrame) -> DataFrame:
    """Return one row per ``path`` and ``json_type`` found in the lines that are JSON objects.

    Paths use dot notation, with ``[]`` for array elements. ``record_count`` counts the records containing the field,
    ``first_date`` is when it was first seen, and ``mixed`` flags paths with more than one non-null type.

    Values are masked first. This reduces any number of records to a few distinct shapes, and only those are
    traversed in Python.
    """
    line = col("line_text")
    shape = regexp_replace(
        regexp_replace(line, _KEY_OR_STRING, "$1$2$3"), _UP_TO_NUMBER, r"$1\0"
    )
    shapes = (
        lines.filter(~is_placeholder(col("file_name")) & is_json_object(line))
        .groupBy(shape.alias("shape"))
        .agg(
            count("*").alias("records"),
            F.min(leading_date(col("file_name"))).alias("first_date"),
        )
    )
    return (
        map_batches(shapes, _describe_shapes, _SHAPE_FIELDS_SCHEMA)
        .select(inline("fields"), "records", "first_date")
        .groupBy("path", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first_date").alias("first_date"),
        )
        .withColumn(
            "mixed",
            count_if(col("json_type") != "null").over(Window.partitionBy("path")) > 1,
        )
    )


def _describe_shapes(batches: Batches) -> Batches:
    for batch in batches:
        fields = pa.array(
            [_extract_fields(shape) for shape in batch["shape"].to_pylist()],
            _FIELDS_TYPE,
        )
        yield pa.RecordBatch.from_arrays(
            [batch["records"], batch["first_date"], fields], schema=_SHAPE_FIELDS_SCHEMA
        )


def _extract_fields(shape: str) -> list[tuple[str, str]]:
    # Parse objects as tuples of pairs to preserve every value of a duplicate key.
    stack: list[tuple[str, Any]] = list(json.loads(shape, object_pairs_hook=tuple))
    fields = set()
    while stack:
        path, value = stack.pop()
        fields.add((path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]))
        if isinstance(value, tuple):
            stack.extend((f"{path}.{key}", member) for key, member in value)
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    return list(fields)
