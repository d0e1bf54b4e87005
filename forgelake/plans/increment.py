"""Propagate an incremental load through every layer of a lake and report what changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    md5,
    struct,
    to_json,
)

from forgelake.plans.medallion import (
    STAR_SCHEMA,
    build_derived_layers,
    refresh_derived_layers,
    overview,
    validate_totals,
)
from forgelake.silver.storage import read_silver_events
from forgelake.silver.updates import IncrementalLoad
from forgelake.sources.lake import Lake
from forgelake.sources.scratch import materialize
from forgelake.sources.tables import Table

_DIMENSIONS = ("dim_actor", "dim_repo")


def apply_increment(lake: Lake, load: IncrementalLoad) -> DataFrame:
    """Merge the load into the affected silver date partitions and rebuild the layers derived from silver.

    Returns the lake's overview with ``stage`` set to 'before' and 'after', plus the number of rows added, removed and
    changed in each dimension. The previous state is saved first, so a resumed or repeated run returns the same rows.
    """
    before = Table(lake.ops / "before_load" / "overview")
    old_digests = Table(lake.ops / "before_load" / "dimensions")
    if not before.version() == old_digests.version() == load.version:
        if load.is_merged():
            build_derived_layers(lake, load.events_before(), f"before-{load.version}")
        else:
            refresh_derived_layers(lake)
        old_digests.write(_dimension_digests(lake), load.version)
        before.write(overview(lake), load.version)

    load.merge()
    refresh_derived_layers(lake)
    after = materialize(
        overview(lake).union(_changes(old_digests.read(), _dimension_digests(lake)))
    )
    validate_totals(after)
    return (
        before.read()
        .selectExpr("'before' AS stage", "*")
        .union(after.selectExpr("'after'", "*"))
    )


def _dimension_digests(lake: Lake) -> DataFrame:
    """Return the ``dimension`` name, ``id`` and row hash (``digest``) of each stored dimension row."""

    def compute_digests(name: str) -> DataFrame:
        df = Table(
            lake.silver / name, STAR_SCHEMA[name](read_silver_events(lake)).schema
        ).read()
        return df.select(lit(name), df.columns[0], md5(to_json(struct("*"))))

    return reduce(DataFrame.union, map(compute_digests, _DIMENSIONS)).toDF(
        "dimension", "id", "digest"
    )


def _changes(old_digests: DataFrame, new_digests: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    digest_pairs = (
        old_digests.withColumnRenamed("digest", "old")
        .unionByName(
            new_digests.withColumnRenamed("digest", "new"), allowMissingColumns=True
        )
        .groupBy("dimension", "id")
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
    )
    counts = [
        struct(
            lit(f"{name}_changes"),
            lit(label),
            count_if((col("dimension") == name) & condition),
        )
        for name in _DIMENSIONS
        for label, condition in {
            "added": old.isNull(),
            "removed": new.isNull(),
            "changed": old != new,
        }.items()
    ]
    return digest_pairs.agg(array(*counts).alias("counts")).select(inline("counts"))
