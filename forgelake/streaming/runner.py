"""Start a streaming query or resume it from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forgelake.session import (
    SHUFFLE_PARTITIONS,
    file_listing_settings,
    session_defaults,
    task_count,
)
from forgelake.sources.locations import Location

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_PROVIDER_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _PROVIDER_CONFIG_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read before every write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs a single streaming query, saving its progress to ``checkpoint``.

    Without a trigger ``interval`` such as '1 minute', it processes all available data and then returns.
    ``memory`` is an optional TTL for deduplication state, such as '30 days'. A duplicate that arrives after the TTL
    is treated as new, so older files in the checkpoint's ``seen`` directory can safely be expired.
    """

    checkpoint: Location
    interval: str | None = None
    memory: str | None = None

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows. An interrupted batch is replayed."""
        self._run(stream.writeStream.outputMode("update").foreachBatch(process_batch))

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        spark = self.checkpoint.spark
        settings = {
            **file_listing_settings(spark),
            SHUFFLE_PARTITIONS: str(task_count(spark)),
        }
        if spark.conf.get(_PROVIDER_CONFIG_KEY, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER:
            settings.update(_ROCKSDB_SETTINGS)
        # A query captures the session config when it starts, so the settings are only needed for start().
        with session_defaults(spark, {**settings, **self.checkpoint.options}):
            query = (
                writer.option("checkpointLocation", self.checkpoint.path)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
