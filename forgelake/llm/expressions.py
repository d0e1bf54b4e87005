"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Arrays are immutable, so appending one sum at a time would take quadratic time. A Hillis-Steele scan doubles the
    offset on each pass and needs only a logarithmic number of passes.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - offset), lit(0)),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return bind(numbers, scan)
