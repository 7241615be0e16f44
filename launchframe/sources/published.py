"""Tables that are published together and only once they have been checked.

Every publication writes its tables into a folder of its own. A last small write names that folder, so
readers see all tables of one publication and never a part of them. When a check fails, that write does not
happen and the earlier publication stays the current one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Tables = dict[str, DataFrame]


def publish(tables: Tables, root: str, check: Callable[[Tables], object]) -> Tables:
    """Write ``tables``, run ``check`` on what was written and make it current; returns the written tables.

    ``check`` raises to refuse the publication. One job at a time may publish under ``root``.
    """
    spark = next(iter(tables.values())).sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        table.write.parquet(f"{root}/versions/{version}/{name}")
    written = {name: spark.read.parquet(f"{root}/versions/{version}/{name}") for name in tables}
    check(written)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{root}/current")
    return written


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the current publication."""
    version = spark.read.parquet(f"{root}/current").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{root}/versions/{version}/{name}")
