"""Per-entity event sequences: order number and previous event, safe under heavy skew.

The obvious plan, ``Window.partitionBy(entity).orderBy(time)``, sorts each entity's whole history
in one task. One booster can carry a tenth (or more) of all uses, so that task would hold a tenth
of the table, and adaptive execution does not split window partitions. Instead:

1. ``repartitionByRange`` on (entity, order...) cuts the global order into balanced slices. The
   range partitioner samples the sort key, so a hot entity is spread over many slices.
2. Inside each (entity, slice) one window gives the local position, the previous row and the
   slice's row count.
3. The last row of every (entity, slice) is a tiny summary: an entity spans at most as many rows
   there as there are slices. A window over it per entity gives each slice the number of rows
   before it and the row that precedes its first row.
4. A join on (entity, slice) stitches the slices together. The big side is already hash
   partitioned on those keys by step 2, so only the summary moves.

Slice numbers come from a sampled partitioner, so two evaluations of the input could cut the order
differently. The windowed rows are therefore checkpointed (reliably, to the shared checkpoint
folder) before they are used twice: both branches then see the same slices, a lost executor cannot
re-cut them, and the checkpoint keeps the (entity, slice) hash partitioning for the final join.

The entity is carried as a one-field struct, which is never null: that keeps the optimiser from
inferring a not-null filter on one side only, so both sides share one shuffle of the input.
Rows with a null entity form no sequence: their position and previous values are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchframe.session import ensure_checkpoint_dir


def sequence_within(df: DataFrame, entity: str, order: Sequence[Column], carry: Sequence[str],
                    position: str = "position", prefix: str = "previous_",
                    slices: int | None = None, running: Sequence[str] = (), slice_as: str | None = None) -> DataFrame:
    """Add ``position`` (1, 2, ... per entity in ``order``) and ``prefix + c`` for each ``carry``.

    ``order`` must make rows that tie on it interchangeable for the caller; the previous values are
    null on an entity's first row. For each numeric column ``r`` in ``running``, ``r + "_running"``
    is its running total per entity up to and including the row.

    With ``slice_as`` the result has each row's slice in that column. A table that has the column already, from a
    sequence of the same rows over the same entity and order, keeps its slices and is not cut again.
    """
    sliced = slice_as in df.columns
    if sliced:
        ranged = df.select("*", F.col(slice_as).alias("_slice"))
    else:
        n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranged = (df.repartitionByRange(n, F.col(entity).asc_nulls_last(), *order)
                  .select("*", F.spark_partition_id().alias("_slice")))
    ranged = ranged.select("*", F.struct(F.col(entity).alias("k")).alias("_ek"))
    part = Window.partitionBy("_ek", "_slice")
    w = part.orderBy(*order)
    ensure_checkpoint_dir(df.sparkSession)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(
        "*", F.row_number().over(w).alias("_lpos"), F.count(F.lit(1)).over(part).alias("_n"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
        *[F.sum(r).over(upto).alias(f"_run_{r}") for r in running]).checkpoint(eager=True)

    per_entity = Window.partitionBy("_ek").orderBy("_slice")
    bridge = (local.where(F.col("_lpos") == F.col("_n"))
              .select("_ek", "_slice",
                      F.coalesce(F.sum("_n").over(per_entity.rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0)).alias("_before"),
                      *[F.lag(c).over(per_entity).alias(f"_carry_{c}") for c in carry],
                      *[F.coalesce(F.sum(f"_run_{r}").over(per_entity.rowsBetween(Window.unboundedPreceding, -1)),
                                   F.lit(0)).alias(f"_carried_{r}") for r in running]))

    joined = local.join(bridge, ["_ek", "_slice"], "left")
    keyed = F.col(entity).isNotNull()
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(keyed, F.col("_before") + F.col("_lpos")).cast("bigint").alias(position),
        *[F.when(keyed, F.when(F.col("_lpos") == 1, F.col(f"_carry_{c}"))
                 .otherwise(F.col(f"_lag_{c}"))).alias(prefix + c) for c in carry],
        *[F.when(keyed, F.col(f"_carried_{r}") + F.col(f"_run_{r}")).alias(f"{r}_running") for r in running],
        *([F.col("_slice").alias(slice_as)] if slice_as and not sliced else []))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """``keys`` and the middle ``value`` of each group, or the mean of the two middle ones.

    The values are numbered in order by :func:`sequence_within`, so no task holds all values of a group.
    Null values are left out, and so are groups without any other; ``keys`` must not be null.
    """
    groups = df.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("_group"), F.col(value).alias("_value"))
    sizes = groups.groupBy(F.col("_group").alias("_of")).agg(F.count(F.lit(1)).alias("_size"))
    ranked = sequence_within(groups, "_group", [F.col("_value").asc()], carry=[], position="_rank")
    middle = ranked.join(sizes, F.col("_group") == F.col("_of")).where(F.abs(2 * F.col("_rank") - F.col("_size") - 1) <= 1)
    return middle.groupBy("_group").agg(F.avg("_value").alias(name)).select("_group.*", name)
