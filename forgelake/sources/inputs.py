"""Input tables, stored as Parquet files or folders named ``<table>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.sources.event_files import read_numbered_lines, write_lines
from forgelake.sources.lake import Lake
from forgelake.sources.locations import Location
from forgelake.sources.schemas import INPUT_TABLES


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def input_location(spark: SparkSession, data_dir: str, table_name: str) -> Location:
    """Return :func:`input_path` as a location, for listing or writing the table."""
    return Location(spark, input_path(data_dir, table_name))


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def prepare_bronze_folder(spark: SparkSession, data_dir: str, lake: Lake) -> Location:
    """Return the lake's bronze folder, first writing the ``bronze_lines`` table to it if that table exists."""
    # If both the table and the folder are missing, reading the table gives the clearer error.
    if (
        input_location(spark, data_dir, "bronze_lines").exists()
        or not lake.bronze.exists()
    ):
        write_lines(read_input(spark, data_dir, "bronze_lines"), lake.bronze)
    return lake.bronze


def bronze_lines(spark: SparkSession, data_dir: str, lake: Lake | None) -> DataFrame:
    """Read the ``bronze_lines`` table, falling back to numbered lines from the lake's bronze files."""
    if lake is None or input_location(spark, data_dir, "bronze_lines").exists():
        return read_input(spark, data_dir, "bronze_lines")
    return read_numbered_lines(lake.bronze)
