"""Named Parquet tables under one folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, root: str, name: str = "loaded_cores") -> DataFrame:
    """A loaded warehouse table by name, all rows and columns unchanged."""
    return read_table(spark, root, name)
