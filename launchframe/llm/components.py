"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchframe.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id in ``links`` (``a``, ``b``).

    Each pass takes the smallest label among the neighbours and then that label's own label, so the
    number of passes grows with the logarithm of the longest path. Only ids are moved, and each pass
    is written to the shared folder, so a lost executor costs one pass.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("lower"), F.col("component").alias("before"))
        own = labels.select(F.col("id").alias("lower"), F.col("component").alias("jump"))
        moved = materialize(lower.join(own, "lower").select("id", F.least("lower", "jump").alias("component"), "before"), "labels")
        labels = moved.select("id", "component")
        if moved.where("component <> before").isEmpty():
            return labels
