"""Data-quality checks. Each returns a small report DataFrame; ``gate`` fails a run on it.

Row-level rules of one table are fused into one aggregate (one scan, map-side partial counts), and
only reports -- never data -- reach the driver, when a gate looks at them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityCheckFailed(RuntimeError):
    """A quality gate found failing rows."""


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_count)`` for each column, from one aggregate over ``df``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null ``key`` values held by more than one row, with their row counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .where(F.col("row_count") > 1))


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null ``key`` matches no parent row (repeats kept, columns in order)."""
    return (child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")
            .select(*child.columns))


def schema_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, Spark type, the table's row count and the column's nulls."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_n{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    pairs = ", ".join(f"'{c}', {i + 1}L, '{types[c]}', `_n{i}`" for i, c in enumerate(cols))
    return agg.selectExpr(
        f"'{table_name}' AS table_name", "_rows AS row_count",
        f"stack({len(cols)}, {pairs}) AS (column_name, position, data_type, null_count)"
    ).select("table_name", "column_name", "position", "data_type", "row_count", "null_count")


def column_drift(headers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per object, names in its header but not in its table's catalogue, and the reverse.

    ``headers``: ``(object_key, table_name, header)``; ``catalogue``: ``(table_name, column_name)``.
    The catalogue is folded to one name list per table (a handful of rows) before the join.
    """
    names = catalogue.groupBy("table_name").agg(F.collect_set("column_name").alias("_expected"))
    joined = headers.join(F.broadcast(names), "table_name", "left")
    expected = F.coalesce(F.col("_expected"), F.array().cast("array<string>"))
    extra = F.transform(F.array_except("header", expected), lambda c: F.struct(c.alias("column_name"),
                                                                               F.lit("warehouse").alias("missing_in")))
    missing = F.transform(F.array_except(expected, "header"), lambda c: F.struct(c.alias("column_name"),
                                                                                 F.lit("staged").alias("missing_in")))
    return (joined.select("object_key", "table_name", F.explode(F.concat(extra, missing)).alias("d"))
            .select("object_key", "table_name", "d.column_name", "d.missing_in"))


def gate(report: DataFrame, failing: F.Column, what: str) -> DataFrame:
    """Raise :class:`QualityCheckFailed` when any report row is ``failing``; else return the report."""
    bad = report.where(failing)
    if count := bad.count():
        raise QualityCheckFailed(f"{what}: {count} failing row(s), e.g. {bad.take(3)}")
    return report


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
