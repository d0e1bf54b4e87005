"""Run the few steps that need Python on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

import forgelake

Batches = Iterator[pa.RecordBatch]

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(forgelake)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema | StructType
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``, given an Arrow or Spark output schema."""
    if isinstance(schema, pa.Schema):
        schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return df.mapInArrow(func, schema)
