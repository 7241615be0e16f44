"""Group documents that share at least 80% of their word 5-grams.

1. Texts with the same set of 5-grams form a class; one document of each class goes on.
2. Candidates come from a sample of each set, its 64 smallest hashes. Two sets that are 80% alike have
   at least half of their samples in common (the chance of fewer is below one in ten million), so they
   meet in one of the rarer elements of both samples. Passages that many documents share are common
   elements and bring nobody together by themselves.
3. Documents that meet are put into tiles of bounded size, a large cluster being cut by set size and
   salt. In a tile every set has a bitmap; counting bits that only one of two bitmaps has bounds their
   overlap from above, and the pairs left are decided on the sorted sets. Pairs that are connected
   already are passed over.
4. In clusters of several tiles, the tiles' largest groups are joined by one delegate each; whatever is
   still outside the cluster's main group is then compared with all tiles of fitting set sizes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.llm.batches import bounded, utf8
from launchframe.llm.components import components
from launchframe.llm.shingles import shingle_sets
from launchframe.session import materialize

SHARED_PERCENT = 80
_SAMPLE = 64
_TILE = 1000
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _profiles(docs: DataFrame) -> DataFrame:
    """Set size, a digest of the set and its smallest hashes, for each document."""
    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sizes, keys, samples = [], [], []
            for found in shingle_sets(utf8(batch.column(1))):
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                samples.append(found[:_SAMPLE].view(np.int64))
            starts = np.cumsum([0, *map(len, samples)], dtype=np.int32)
            sample = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(samples)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), sample],
                                             ["doc_id", "n_shingles", "set_key", "sample"])

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, set_key binary, sample array<long>")


def _meetings(classes: DataFrame) -> DataFrame:
    """Links from each document to the first one that has one of its rarer sample elements."""
    elements = classes.select("id", F.size("sample").alias("n"), F.explode("sample").alias("element"))
    shared = materialize(elements.groupBy("element").count().where("count > 1"), "shared")
    known = elements.join(shared, "element").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("count", "element"))).alias("shared"))
    # Of n elements the n // 2 + 1 rarest count; those that nobody shares come first.
    rare = F.expr("slice(shared, 1, greatest(0, n div 2 + 1 - (n - size(shared))))")
    entries = materialize(known.select("id", F.explode(rare).alias("e")).select("id", "e.element"), "meetings")
    first = materialize(entries.groupBy("element").agg(F.min("id").alias("a")), "first")
    return entries.join(first, "element").select("a", F.col("id").alias("b")).where("a <> b")


class _Groups:
    """Which sets of a tile are connected, and the links found."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], group: np.ndarray):
        order = np.argsort([len(s) for s in sets], kind="stable")
        self.ids, self.sets, self.group = [ids[k] for k in order], [sets[k] for k in order], group[order]
        self.links: list[tuple[int, int]] = []

    def connect(self) -> None:
        sizes = np.array([len(s) for s in self.sets])
        width = 1 << max(6, int(2 * sizes.max()).bit_length())
        maps = np.zeros((len(sizes), width // 8), np.uint8)
        for row, found in zip(maps, self.sets):
            places = (found >> np.uint64(7)) & np.uint64(width - 1)
            np.bitwise_or.at(row, places >> np.uint64(3), np.left_shift(1, places & np.uint64(7)).astype(np.uint8))
        maps = maps.view(np.uint64)
        for i in range(len(sizes) - 1):
            upto = np.searchsorted(sizes, sizes[i] * 100 // SHARED_PERCENT, "right")
            others = i + 1 + np.flatnonzero(self.group[i + 1:upto] != self.group[i])
            if len(others):
                only_here = np.bitwise_count(maps[i] & ~maps[others]).sum(1, dtype=np.int64)
                only_there = np.bitwise_count(maps[others] & ~maps[i]).sum(1, dtype=np.int64)
                most = np.minimum(sizes[i] - only_here, sizes[others] - only_there)
                for j in others[100 * most >= SHARED_PERCENT * (sizes[i] + sizes[others] - most)]:
                    if self.group[i] != self.group[j] and self._alike(i, j):
                        self.links.append((self.ids[i], self.ids[j]))
                        self.group[self.group == self.group[j]] = self.group[i]

    def _alike(self, i: int, j: int) -> bool:
        small, large = self.sets[i], self.sets[j]
        place = np.searchsorted(large, small)
        shared = np.count_nonzero(large[np.minimum(place, len(large) - 1)] == small)
        return 100 * shared >= SHARED_PERCENT * (len(small) + len(large) - shared)


def _links(tiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Links inside tiles (``tile``, ``cluster``, ``id``, ``group``); equal groups count as connected."""
    def connect(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        clusters = table["cluster"].to_numpy()
        order, links = np.argsort(clusters, kind="stable"), []
        for rows in np.split(order, np.flatnonzero(np.diff(clusters[order])) + 1):
            part = table.take(rows)
            found = _Groups(part["id"].to_pylist(), list(shingle_sets(utf8(part["text"].combine_chunks()))), part["group"].to_numpy().copy())
            found.connect()
            links += found.links
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*links) if links else ((), ()))], schema=_LINKS)

    return materialize(tiles.join(texts, "id").groupBy("tile").applyInArrow(connect, "a long, b long"), "links")


def _tile(*parts: Column | str) -> Column:
    return F.concat_ws(":", *(F.col(p) if isinstance(p, str) else p for p in parts)).alias("tile")


def _band(size: Column) -> Column:
    """Sets that are 80% alike lie in the same band or in neighbouring ones."""
    return F.floor(F.log(size) / math.log(100 / SHARED_PERCENT)).cast("long")


def _class_links(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Enough links between documents of different classes to connect all that are alike."""
    clusters = components(_meetings(classes)).join(classes.select("id", "n_shingles"), "id").select(
        "id", F.col("component").alias("cluster"), _band("n_shingles").alias("band"))
    sizes = clusters.groupBy("cluster", "band").agg(F.count("*").alias("n"))
    whole = sizes.groupBy("cluster").agg(F.sum("n").alias("in_cluster"))
    placed = materialize(clusters.join(sizes, ["cluster", "band"]).join(whole, "cluster").withColumn(
        "salt", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / _TILE))), "clusters")
    texts = materialize(docs.select(F.col("doc_id").alias("id"), "text").join(placed.select("id"), "id"), "texts")
    tiles = max(1, placed.count() // _TILE)
    small, large = placed.where(F.col("in_cluster") <= _TILE), placed.where(F.col("in_cluster") > _TILE)
    own = F.col("id").alias("group")
    links = _links(small.select(_tile(F.pmod(F.xxhash64("cluster"), F.lit(tiles))), "cluster", "id", own), texts)
    return links if large.isEmpty() else links.union(_large_cluster_links(large, texts))


def _large_cluster_links(large: DataFrame, texts: DataFrame) -> DataFrame:
    """Links in clusters of several tiles; a tile is named by cluster, band and salt."""
    def grouped(links: DataFrame) -> DataFrame:
        found = large.join(components(links), "id", "left")
        return materialize(found.withColumn("group", F.coalesce("component", "id")).drop("component"), "grouped")

    # Each tile also gets the cluster's first document, often the original of many copies.
    blocks = large.select("cluster", "band", "salt").distinct()
    inside = large.select("cluster", "band", "salt", "id").union(blocks.withColumn("id", F.col("cluster"))).distinct()
    links = _links(inside.select(_tile("cluster", "band", "salt"), "cluster", "id", F.col("id").alias("group")), texts)

    largest = F.max_by("group", F.struct("count", "group"))
    delegates = grouped(links).groupBy("cluster", "band", "salt", "group").count().groupBy("cluster", "band", "salt").agg(largest.alias("id"))
    some = delegates.select("cluster", "id").distinct().withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(max(1, blocks.count() // _TILE))))
    links = links.union(_links(some.select(_tile("cluster", "salt"), "cluster", "id", F.col("id").alias("group")), texts))

    now = grouped(links)
    main = now.groupBy("cluster", "group").count().groupBy("cluster").agg(largest.alias("main"))
    outside = materialize(now.join(main, "cluster").where("group <> main").select("cluster", "band", "salt", "id", "group"), "outside")
    if outside.isEmpty():
        return links
    # One tile for each block with documents outside the main group and each other block of fitting sizes.
    asking = outside.select("cluster", F.col("band").alias("b"), F.col("salt").alias("s"), "id", "group")
    fits = "abs(band - b) <= 1 and (band <> b or salt <> s)"
    columns = [_tile("cluster", "b", "s", "band", "salt"), "cluster", "id", "group"]
    asked = now.join(asking.select("cluster", "b", "s").distinct(), "cluster").where(fits).select(*columns)
    return links.union(_links(asked.union(asking.join(blocks, "cluster").where(fits).select(*columns)), texts))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Words are separated by ASCII white space, A-Z count as a-z. A text of one to four words is a single
    element; a null text or one without words has no elements and no links. Texts of any length are
    compared whole. Rows that repeat an id are documents of their own with that id; a row without an id
    has no component. An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    profiles = materialize(_profiles(docs), "profiles")
    classes = materialize(profiles.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").alias("id"), "n_shingles", "sample")).alias("c")).select("set_key", "c.*"), "classes")
    found = components(_class_links(classes, docs))
    labels = classes.select("set_key", "id").join(found, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return profiles.join(materialize(labels, "labels"), "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: the smallest id of each component stays, with all its columns.

    Rows without an id stay. Of rows repeated with the same id and text one stays.
    """
    dropped = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
