"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted on all vectors. Every round assigns each part to its nearest entry, Spark adds up
the parts of each entry, and the entry moves to their mean. All arithmetic is on integers, so the result
does not depend on how the rows are dealt to tasks.

The nearest entry is found by walking lists of neighbours. Each entry has a list of all others, sorted by
distance from it. A search walks the list of the best entry so far and jumps to another list when that one's
entry is nearer. An entry more than twice as far from the best one as the point is cannot be nearer, so there
the search ends, and no entry is measured twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.llm.batches import bounded
from launchframe.session import materialize

#: Components of the vectors are kept as whole multiples of one in so many.
SCALE = 1024
#: Larger components count as this, so that squared distances fit into 64 bits.
_LARGEST = 1 << 24
_SEARCHED_BYTES = 1 << 20


class NeighbourLists:
    """Exact nearest ``entries`` (integers, one row each) of many points at once."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = np.stack([((entries - entry) ** 2).sum(1) for entry in entries])
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest entry, the lower number among equals."""
        best, at = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(1)
        visited = np.zeros((len(points), len(self.entries)), bool)
        visited[:, 0] = True
        live = np.arange(len(points))
        while len(live := live[at[live] < len(self.entries)]):
            live = live[self.gaps[best[live], at[live]] <= 4 * distance[live]]
            entry = self.order[best[live], at[live]]
            at[live] += 1
            new = ~visited[live, entry]
            point, entry = live[new], entry[new]
            visited[point, entry] = True
            measured = ((points[point] - self.entries[entry]) ** 2).sum(1)
            nearer = (measured < distance[point]) | (measured == distance[point]) & (entry < best[point])
            point = point[nearer]
            best[point], distance[point], at[point] = entry[nearer], measured[nearer], 0
        return best, distance


@dataclass
class Compressed:
    """``codes`` has ``vec_id``, ``label``, ``code`` (a byte for each part) and ``error``, the squared distance."""

    codes: DataFrame
    codebooks: np.ndarray  # part, entry, component


def _points(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors as an array of vector, part and component; a short last part is filled with zeros."""
    values = column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)
    return np.pad(values, ((0, 0), (0, -values.shape[1] % parts))).reshape(len(column), parts, -1)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, sums, counts = [NeighbourLists(book) for book in codebooks], np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in bounded(batches, _SEARCHED_BYTES):
            points = _points(batch.column(0), parts)
            for part in range(parts):
                nearest, _ = lists[part].nearest(points[:, part])
                np.add.at(sums[part], nearest, points[:, part])
                counts[part] += np.bincount(nearest, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                         ["part", "entry", "n", "sums"])

    summed = vectors.select("vector").mapInArrow(add_up, "part long, entry long, n long, sums array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(width))).alias("sums"))
    moved = codebooks.copy()
    for row in summed.collect():  # a row for each entry in use
        moved[row.part, row.entry] = np.array(row.sums) // row.n
    return moved


def compress_vectors(embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Compressed:
    """Codes of all ``embeddings`` (``vec_id``, ``embedding``, ``label``) and the codebooks behind them.

    The codebooks begin with the vectors of the smallest ids, or with fewer where there are not enough. Left
    out are vectors that are null or empty, hold a null or a number that is not finite, or differ in length
    from the first one. Repeated rows count each; among equal distances the lower number wins; a null label
    or id stays null; an empty table gives no codes; other columns are ignored.
    """
    whole = F.forall("embedding", lambda x: F.abs(x) < float("inf")) & (F.size("embedding") > 0)
    step = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(_LARGEST)), F.lit(-_LARGEST)).cast("int")
    vectors = materialize(embeddings.where(whole).select("vec_id", "label", F.transform("embedding", step).alias("vector")), "vectors")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow()["vector"].combine_chunks()
    length = len(first[0]) if len(first) else 0
    vectors = vectors.where(F.size("vector") == length)
    codebooks = _points(first.filter(pc.equal(pc.list_value_length(first), length)), parts).transpose(1, 0, 2) if length else np.zeros((parts, 1, 1), np.int64)
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [NeighbourLists(book) for book in codebooks]
        for batch in bounded(batches, _SEARCHED_BYTES):
            points = _points(batch.column(2), parts)
            found = [lists[part].nearest(points[:, part]) for part in range(parts)]
            codes = np.stack([nearest for nearest, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([code.tobytes() for code in codes], pa.binary()),
                                              pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    codes = vectors.select(F.col("vec_id").cast("long"), "label", "vector").mapInArrow(encode, f"vec_id long, label {label}, code binary, error long")
    return Compressed(codes, codebooks)


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, their error alone and over each label, and a digest of the codebooks."""
    found = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    codes = materialize(found.codes, "codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
