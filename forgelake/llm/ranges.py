"""Range partitioning with explicit boundaries (splitters).

``repartitionByRange`` doesn't expose its boundaries, which operators need to detect data that spans partitions.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    from_json,
    get,
    left,
    length,
    lit,
    sequence,
    substring,
    when,
)

from forgelake.llm.expressions import bind
from forgelake.session import task_count

RANGE_COLUMN = "range"

_SAMPLES_PER_RANGE = 50
_MAX_SAMPLES = 1_000_000
_SPLITTER_CHARS = 300


@dataclass(frozen=True)
class RangePartitioner:
    """Partitions string keys into contiguous ranges. Splitters only affect load balance, never results."""

    splitters: list[str]

    @classmethod
    def sample(cls, df: DataFrame, key: Column) -> RangePartitioner:
        """Build one roughly equal-sized range per task. Collects at most about a million truncated keys."""
        range_count = task_count(df.sparkSession)
        fraction = min(_SAMPLES_PER_RANGE * range_count, _MAX_SAMPLES) / max(
            df.count(), 1
        )
        sample_df = df.sample(min(fraction, 1.0), seed=0).select(
            substring(key, 1, _SPLITTER_CHARS)
        )
        keys = sorted(row[0] for row in sample_df.collect())
        return cls(
            sorted(
                {
                    keys[len(keys) * range_id // range_count]
                    for range_id in range(1, range_count)
                    if keys
                }
            )
        )

    def splitter(self, range_id: Column) -> Column:
        """Return the range's exclusive upper bound, or null for the last range or an out-of-bounds id."""
        return get(
            from_json(lit(json.dumps(self.splitters)), "array<string>"), range_id
        )

    def number_of(self, key: Column) -> Column:
        """Return the id of the range that contains the key."""
        return bind(
            key, lambda target: self._count_leading(lambda splitter: splitter <= target)
        )

    def covering(self, prefix: Column) -> Column:
        """Return the ids of all ranges that can contain a key with this prefix."""
        last_range_id = bind(
            prefix,
            lambda target: self._count_leading(
                lambda splitter: left(splitter, length(target)) <= target
            ),
        )
        return sequence(self.number_of(prefix), last_range_id)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition so that each value of the ``range`` column has its own partition."""
        return df.repartitionById(len(self.splitters) + 1, RANGE_COLUMN)

    def _count_leading(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading splitters that satisfy the predicate, using binary search."""
        steps = lit(
            [1 << bit for bit in range(len(self.splitters).bit_length(), -1, -1)]
        )
        return aggregate(
            steps,
            lit(0),
            lambda acc, step: when(
                predicate(self.splitter(acc + step - 1)), acc + step
            ).otherwise(acc),
        )
