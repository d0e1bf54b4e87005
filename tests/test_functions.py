from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, concat_ws, to_json

from forgelake.functions import json_text, text, times
from tests.samples import INVALID_JSON_LINES, NON_OBJECT_JSON_LINES
from tests.support import collect_rows

# Synthetic malformed JSON that lenient parsers accept.
MALFORMED_JSON = (
    '{"a":NaN}',
    '{"a":1,}',
    '{"a":"tab\there"}',
    "{a:1}",
    '{"a":1} // note',
    "",
    " ",
)
VALID_JSON_OBJECTS = (
    "{}",
    ' {"a":1}\t',
    '{"a":1,"a":2}',
    '{"a":{"b":[1,{"c":"}"}]}}',
    '{"a":1}\r',
)


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], "value string"
        )
        assert (
            dict(collect_rows(input_df.select("value", column_fn(col("value")))))
            == expected
        )

    return assert_outputs


def test_parse_instant_requires_exact_format(check):
    malformed = [
        None,
        "",
        "2025-02-29T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T23:59:60Z",
        "2025-01-01T00:00:00.5Z",
        "2025-01-01T00:00:00+00:00",
        "2025-01-01 00:00:00Z",
        "2025-01-01T00:00:00Z\n",
        "2025-1-1T00:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    check(
        times.parse_instant,
        {
            "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
            **dict.fromkeys(malformed),
        },
    )


def test_leading_date_ignores_trailing_characters(check):
    valid = dict.fromkeys(
        ["2025-01-02", "2025-01-02T00:10:00-08:00", "2025-01-029"], date(2025, 1, 2)
    )
    check(
        times.leading_date,
        {
            **valid,
            **dict.fromkeys(["2025-02-30", "2025-1-2  ", "2025", " 2025-01-02", None]),
        },
    )


def test_file_hour_requires_unpadded_hour(check):
    valid = {
        "2025-01-02-0.json": datetime(2025, 1, 2),
        "2025-01-02-23_4.json": datetime(2025, 1, 2, 23),
    }
    invalid = [
        "2025-01-02-03.json",
        "2025-01-02-24.json",
        "2025-01-02-3",
        "2025-02-30-3.json",
        "other",
    ]
    check(times.file_hour, {**valid, **dict.fromkeys(invalid)})


def test_date_parts_use_utc_and_support_pre_epoch_timestamps(check):
    def format_date_parts(value):
        timestamp = times.parse_instant(value)
        day = times.parse_leading_date(value)
        return concat_ws(" ", day, times.hour_of_day(timestamp), times.week_start(day))

    expected = {
        "2025-01-06T00:10:00Z": "2025-01-06 0 2025-01-06",
        "1969-12-31T23:59:59Z": "1969-12-31 23 1969-12-29",
    }
    check(format_date_parts, expected)


def test_owner_of_requires_slash_with_non_empty_prefix(check):
    check(
        text.owner_of,
        {
            "a/b": "a",
            "a/b/c": "a",
            "a/": "a",
            "/b": None,
            "b": None,
            "": None,
            None: None,
        },
    )


def test_is_blank_accepts_only_spaces_and_tabs(check):
    check(text.is_blank, {"": True, " \t ": True, " ": False, " ": False, " x": False})


def test_is_json_object_requires_single_well_formed_object(check):
    invalid = dict.fromkeys(
        [*NON_OBJECT_JSON_LINES, *INVALID_JSON_LINES, *MALFORMED_JSON], False
    )
    check(
        json_text.is_json_object, {**dict.fromkeys(VALID_JSON_OBJECTS, True), **invalid}
    )


def test_is_json_value_requires_single_well_formed_value(check):
    invalid = dict.fromkeys([*INVALID_JSON_LINES, *MALFORMED_JSON], False)
    check(
        json_text.is_json_value,
        {
            **dict.fromkeys([*VALID_JSON_OBJECTS, *NON_OBJECT_JSON_LINES], True),
            **invalid,
        },
    )


def test_strict_parsing_rejects_type_mismatch_and_permissive_parsing_keeps_valid_fields(
    check,
):
    schema = "a bigint, b string"
    mistyped_json = '{"a":"x","b":"y"}'
    common_cases = {'{"a":1,"z":0}': '{"a":1}', '{"a":1} x': None, "null": None}
    check(
        lambda line: to_json(json_text.parse_object(line, schema)),
        {**common_cases, mistyped_json: None},
    )
    check(
        lambda line: to_json(json_text.parse_object_permissive(line, schema)),
        {**common_cases, mistyped_json: '{"b":"y"}'},
    )
