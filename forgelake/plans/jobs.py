"""Jobs that span several layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.plans.increment import apply_increment
from forgelake.plans.medallion import refresh_derived_layers, run_medallion
from forgelake.plans.purge import read_facts_with_names, purge_logins
from forgelake.silver.loads import get_incoming_load, prepare_silver_table
from forgelake.sources.inputs import read_input
from forgelake.sources.lake import Lake


def medallion_run(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the full pipeline: ingest archives into bronze, then build silver, the star schema and six gold summaries."""
    root = (lake or Lake.fresh(spark)).root
    manifest, landing = (
        read_input(spark, data_dir, table)
        for table in ("download_manifest", "landing_archives")
    )
    return run_medallion(manifest, landing, root.path, root.options)


def medallion_increment(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply the incoming load to silver, the star schema and the summaries, and return a before/after report."""
    lake = lake or Lake.fresh(spark)
    prepare_silver_table(spark, data_dir, lake)
    return apply_increment(lake, get_incoming_load(spark, data_dir, lake))


def account_purge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Delete accounts labelled as automated from silver, the star schema and gold, and return the remaining facts."""
    lake = lake or Lake.fresh(spark)
    prepare_silver_table(spark, data_dir, lake)
    refresh_derived_layers(lake)
    purge_logins(
        lake,
        read_input(spark, data_dir, "login_labels")
        .filter("is_automated")
        .select("login"),
    )
    return read_facts_with_names(lake)
