"""Route late-arriving events to a separate table instead of dropping them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, when
from pyspark.sql.types import StructType

from forgelake.functions.times import HOUR, file_hour
from forgelake.operators.ranking import first_per_key
from forgelake.silver.cleaning import flatten, parse_event_time
from forgelake.sources.locations import Location
from forgelake.sources.schemas import FLAT_EVENT_SCHEMA
from forgelake.streaming.live_table import LiveTable
from forgelake.streaming.runner import StreamRunner

ALLOWED_DELAY_SECONDS = 2 * HOUR

_LINE_KEYS = ["source_file", "line_no"]
_ROUTED_SCHEMA = f"""
    {FLAT_EVENT_SCHEMA}, source_file string, line_no bigint,
    event_at timestamp, file_hour timestamp, cutoff timestamp, route string, batch_id bigint
"""


@dataclass(frozen=True)
class LateEventRouter:
    """Splits a stream of nested events into late and on-time tables. Input must arrive in file-hour order.

    A row's ``cutoff`` is the maximum event time of all earlier file hours minus the allowed delay. The maximum is
    tracked per file hour, so unlike with a watermark, the result does not depend on micro-batch boundaries.

    The tables are the ``route=late`` and ``route=on_time`` partitions of ``target``. Rows are written as delivered,
    without a shuffle. :meth:`late_rows` and :meth:`on_time_rows` deduplicate reloaded source lines on read.
    """

    target: Location
    progress: Location
    allowed_delay_seconds: int = ALLOWED_DELAY_SECONDS

    def run(self, raw: DataFrame, runner: StreamRunner) -> None:
        """Route the stream's rows, dropping those that lack a valid event time or a file hour."""
        events = parse_event_time(flatten(raw, *_LINE_KEYS)).drop("event_date")
        runner.for_each_batch(
            events.withColumn("file_hour", file_hour(col("source_file"))), self._route
        )

    def late_rows(self) -> DataFrame:
        """Return the rows whose event time is before their cutoff."""
        return self._lines("late")

    def on_time_rows(self) -> DataFrame:
        """Return the routed rows that are not late."""
        return self._lines("on_time")

    def _lines(self, route: str) -> DataFrame:
        self.target.make_folder()
        routed_df = self.target.read("parquet", _ROUTED_SCHEMA).filter(
            col("route") == route
        )
        return first_per_key(routed_df, _LINE_KEYS, ["batch_id"]).drop(
            "route", "batch_id"
        )

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        # The unpartitioned window has only one row per file hour.
        previous_max = F.max("latest").over(
            Window.orderBy("file_hour").rowsBetween(Window.unboundedPreceding, -1)
        )
        cutoff = timestamp_seconds(
            unix_seconds(previous_max) - self.allowed_delay_seconds
        )
        cutoffs = self._advance(batch_df, batch_id).select(
            "file_hour", cutoff.alias("cutoff")
        )
        route = when(col("event_at") < col("cutoff"), "late").otherwise("on_time")
        routed_df = batch_df.join(cutoffs, "file_hour").withColumns(
            {"route": route, "batch_id": lit(batch_id)}
        )
        writer = self.target.writer(routed_df).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.target.path, mode="overwrite", partitionBy=["route", "batch_id"]
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update and return the maximum event time (``latest``) seen so far for each file hour."""
        schema = StructType.fromDDL("file_hour timestamp, latest timestamp")
        table = LiveTable(self.progress, schema, ["file_hour"], full_every=1)
        event_times = table.read(before=batch_id).union(
            batch_df.select("file_hour", "event_at")
        )
        table.store(
            event_times.groupBy("file_hour")
            .agg(F.max("latest").alias("latest"))
            .dropna(),
            batch_id,
        )
        return table.read(before=batch_id + 1)
