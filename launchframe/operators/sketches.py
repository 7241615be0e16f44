"""Bounded-memory summaries: heavy hitters, plus thin helpers over Spark's own sketches.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use Spark's mergeable
quantile summaries (``percentile_approx``); both aggregate partially on the map side, so a hot group
costs one small sketch per task, never its raw rows.

Heavy hitters use Misra-Gries summaries: each partition keeps at most ``k`` counters while it
streams its rows, and the partitions' counts are added up. With ``k >= 2/s`` counters, they fall short
of a value's true count by less than a share ``s/2`` of all rows, so a value holding at least ``s`` still
reaches ``s/2``. At most ``2/s`` values do, however many partitions there are. These candidates are then
counted exactly in one broadcast-filtered pass, so reported counts carry no estimation error at all.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions here run inside Python workers; ship them with the job so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def misra_gries_reduce(counts: dict, k: int) -> dict:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count, drop what reaches 0."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c - cut > 0}


def _partition_summary(column: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for batch in batches:
            for key, c in batch[column].dropna().value_counts().items():
                counts[key] = counts.get(key, 0) + int(c)
            counts = misra_gries_reduce(counts, k)
        if counts:
            yield pd.DataFrame({column: list(counts.keys()), "_estimate": list(counts.values())})
    return summarise


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with their exact counts.

    Memory per task is bounded by ``k = ceil(2/share)`` counters (plus one Arrow batch).
    Null values are never reported.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    k = math.ceil(2 / share)
    key_type = df.schema[column].dataType
    out_schema = T.StructType([T.StructField(column, key_type), T.StructField("_estimate", T.LongType())])
    total = df.count()
    # At most 2 / share candidates: small by construction, so broadcasting is safe.
    candidates = (df.select(column).mapInPandas(_partition_summary(column, k), out_schema)
                  .groupBy(column).agg(F.sum("_estimate").alias("_estimate"))
                  .where(F.col("_estimate") >= F.lit(share * total / 2)).select(column))
    exact = (df.select(column).join(F.broadcast(candidates), column, "left_semi")
             .groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("approx_uses")))
    return exact.where(F.col("approx_uses") >= F.lit(share * total))


def approx_distinct(col: str | Column, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ distinct count; ``relative_error`` is the standard error of the estimate."""
    return F.approx_count_distinct(col, rsd=relative_error).cast("bigint")


def approx_quantiles(col: str | Column, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Quantile summary: each value's rank is within ``n / accuracy`` of the exact rank."""
    return F.percentile_approx(col, probabilities, accuracy)
