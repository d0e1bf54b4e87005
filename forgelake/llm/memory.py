"""Limit memory usage in tasks that pass full texts to Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 8 << 20

_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures a limit.

    Each batch is copied several times, off-heap and in the worker, and Spark's default allows batches of up to 64 MB.
    The setting can't be restored afterwards, because Spark reads it at execution time, not when the plan is built.
    """
    if spark.conf.get(_BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(_BATCH_LIMIT_KEY, str(BATCH_BYTES))


def iter_blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``block_bytes`` of text, exceeding it by at most one row.

    Workers are reused across tasks, so unused Arrow pool memory is released to the OS after each block.
    """
    sizes = pc.binary_length(texts).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()
