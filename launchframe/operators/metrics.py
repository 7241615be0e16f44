"""Counts, rates, deterministic top-k and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the table's row count (a global aggregate: partial counts, then one sum)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count",
             drop_null_keys: bool = False) -> DataFrame:
    """Rows per key. SQL semantics keep one null group; ``drop_null_keys`` removes it first."""
    if drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        df = df.where(cond)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def percentage(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` in that order, unrounded; null when ``whole`` is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), w.cast("double")) * F.lit(100.0)


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Sort by ``order`` and keep the first ``k`` rows (all when ``k`` is None).

    ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: each partition keeps its own k best
    rows and only those meet in the final merge, so no global sort of the input happens.
    """
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def left_fill(left: DataFrame, right: DataFrame, on: Sequence[str], fill: dict[str, int]) -> DataFrame:
    """Left join, then replace nulls the missing right side left behind with the given values."""
    return left.join(right, list(on), "left").fillna(fill)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap whatever the table's size.
    Beyond the bound the table is returned unmarked and joins fall back to a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
