"""Strict validation and parsing of a single line of JSON.

Spark's JSON functions stop after the first value, so they accept ``{"a": 1} and more``, and its file reader
turns a top-level array into rows. Here each line is parsed as the first item of an array whose second item is a
sentinel. The sentinel is only parsed as the second item when the line is exactly one value.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    exists,
    from_json,
    get,
    lit,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# The field name is randomized at import time so that input data can't forge the sentinel.
_SENTINEL_FIELD = f"end_{secrets.token_hex(8)}"
_SENTINEL = f'{{"{_SENTINEL_FIELD}":true}}'


def parse_object(line: Column, schema: str) -> Column:
    """Parse the line with ``schema`` (DDL). Null unless it is one JSON object and each field has its declared type."""

    def extract_object(parsed: Column) -> Column:
        has_sentinel = _has_two_items(parsed) & get(parsed["items"], 1)[_SENTINEL_FIELD]
        return when(has_sentinel, get(parsed["items"], 0).dropFields(_SENTINEL_FIELD))

    # Binding the parsed value to a lambda variable evaluates it once, however often the checks reference it.
    parsed = _parse_with_sentinel(line, f"struct<{schema}, {_SENTINEL_FIELD} boolean>")
    return transform(array(parsed), extract_object)[0]


def parse_object_permissive(line: Column, schema: str) -> Column:
    """Like :func:`parse_object`, but a type mismatch nulls only the affected field. Parses the line twice."""
    return when(is_json_object(line), from_json(line, schema, _STRICT_JSON_OPTIONS))


def is_json_object(line: Column) -> Column:
    """Check whether the line is exactly one well-formed JSON object. Never null."""

    def is_single_object(parsed: Column) -> Column:
        has_sentinel = get(parsed["items"], 1)[_SENTINEL_FIELD].isNotNull()
        return (
            _has_two_items(parsed) & get(parsed["items"], 0).isNotNull() & has_sentinel
        )

    return exists(
        array(_parse_with_sentinel(line, f"struct<{_SENTINEL_FIELD} boolean>")),
        is_single_object,
    )


def is_json_value(line: Column) -> Column:
    """Check whether the line is exactly one well-formed JSON value of any type. Never null."""
    return exists(
        array(_parse_with_sentinel(line, "string")),
        lambda parsed: _has_two_items(parsed)
        & get(parsed["items"], 1).eqNullSafe(_SENTINEL),
    )


def _parse_with_sentinel(line: Column, item_type: str) -> Column:
    document = concat(lit('{"items":['), line, lit(f",{_SENTINEL}]}}"))
    return from_json(
        document, f"items array<{item_type}>, fault string", _STRICT_JSON_OPTIONS
    )


def _has_two_items(parsed: Column) -> Column:
    return parsed["fault"].isNull() & array_size(parsed["items"]).eqNullSafe(2)
