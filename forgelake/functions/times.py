"""UTC date and time functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    floor,
    lit,
    pmod,
    regexp_extract,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The calendar has no year zero, although Spark's casts accept one.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def is_iso_timestamp(text: Column) -> Column:
    """Check whether ``text`` is a valid timestamp in the exact format ``YYYY-MM-DDThh:mm:ssZ``."""
    return (
        text.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}Z\z")
        & parse_leading_date(text).isNotNull()
    )


def parse_leading_date(text: Column) -> Column:
    """Parse the date prefix of a string whose format is already validated. Null if the date doesn't exist."""
    return substring(text, 1, 10).try_cast("date")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a string validated by :func:`is_iso_timestamp`. Reading fixed positions is cheaper than a cast."""
    hour, minute, second = (
        substring(text, position, 2).try_cast("int") for position in (12, 15, 18)
    )
    return timestamp_seconds(
        _midnight_epoch_seconds(parse_leading_date(text))
        + hour * HOUR
        + minute * MINUTE
        + second
    )


def parse_instant(text: Column) -> Column:
    """Parse ``text`` as a timestamp in the exact format ``YYYY-MM-DDThh:mm:ssZ``. Null if invalid."""
    return when(is_iso_timestamp(text), parse_iso_timestamp(text))


def leading_date(text: Column) -> Column:
    """Parse the first ten characters as a ``YYYY-MM-DD`` date. Null if invalid."""
    return when(text.rlike(f"^{_DATE_PATTERN}"), parse_leading_date(text))


def file_hour(file_name: Column) -> Column:
    """Parse the hour's start from a name like ``2025-01-31-7.json`` or ``2025-01-31-7_2.json``. Null if invalid."""
    hour = regexp_extract(
        file_name, rf"^{_DATE_PATTERN}-(1?\d|2[0-3])[_.]", 1
    ).try_cast("int")
    return at_hour(parse_leading_date(file_name), hour)


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after 00:00 UTC on ``day``."""
    return timestamp_seconds(_midnight_epoch_seconds(day) + hour * HOUR)


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def hour_of_day(timestamp: Column) -> Column:
    """Return the timestamp's UTC hour, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def _midnight_epoch_seconds(day: Column) -> Column:
    return unix_date(day).cast("bigint") * DAY
