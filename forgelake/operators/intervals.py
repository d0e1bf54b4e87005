"""Sessionize timestamps or intervals per key, including keys that are continuously active.

Rows are first aggregated into time buckets as long as the allowed gap. Everything that starts in one bucket belongs
to the same session, so the window that detects session boundaries processes one row per bucket. The time range
bounds the number of buckets: 17,520 per year for a 30-minute gap, regardless of how many rows the key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from forgelake.functions.times import period_number, seconds_between


def time_bucket(timestamp: Column, gap_seconds: int) -> Column:
    """Return the time bucket of a timestamp or interval start, as a column named ``slot``."""
    return period_number(timestamp, max(gap_seconds, 1)).alias("slot")


def assign_session_numbers(buckets: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add ``session_no``, starting at 1 for each key.

    ``buckets`` must have one row per key and ``slot``, with ``started_at`` and ``ended_at``. A new session begins
    when a bucket starts more than ``gap_seconds`` after all earlier buckets have ended.
    """
    key_window = Window.partitionBy(key).orderBy("slot")
    latest_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = seconds_between(latest_end, "started_at") <= gap_seconds
    session_number = F.sum("opens").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", session_number.cast("int"))
        .drop("opens")
    )
