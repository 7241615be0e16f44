"""The trie of shared beginnings of conversations, read off their sorted order.

A prompt that many conversations begin with is computed or stored once if its node is known. Sorted by
their turns, the conversations below a node are neighbours. For each conversation the number of turns it
shares with the one before it is enough to find them: in a sparse table of range minima over these
numbers, every prefix searches how far its members reach to the left and to the right, independently of
all others. What a node reports then follows from running sums.

Spark sorts the conversations into slices, so copies of one conversation spread over many tasks. A node
inside one slice is final there; the few that cross a border leave one part per slice, which are added up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchframe.session import ensure_checkpoint_dir, materialize

_DIGEST_BYTES = 16
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PARTS = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), ("ends", pa.string()), ("slice", pa.int64()),
                    *((name, pa.int64()) for name in ["conv_id", "depth", "parent_conv_id", *_SUMS])])
_PARTS_SQL = "key binary, parent_key binary, ends string, " + ", ".join(f"{f.name} long" for f in list(_PARTS)[3:])


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, a digest and the text's bytes for each turn in order.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text counts as empty, a null turn
    comes first, rows of one turn number stand in the order of their digests, and repeated rows stay. Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat_ws("\n", F.length(role).cast("string"), role, text), 256), 1, 2 * _DIGEST_BYTES)
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    lists = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t.digest.alias("digest"), t.bytes.alias("bytes"))).alias("turns"))


class SparseMinimum:
    """Minima of any range of ``values``: level k holds the minimum of every ``2**k`` neighbours."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (k := len(self.levels) - 1) <= len(values):
            self.levels.append(np.minimum(self.levels[k][:-(1 << k)], self.levels[k][1 << k:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each range, ends included."""
        level, found = np.frexp(last - first + 1)[1] - 1, np.empty(len(first), self.levels[0].dtype)
        for k, minima in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(minima[first[at]], minima[last[at] - (1 << k) + 1])
        return found

    def extents(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far rows reach from ``at`` with all values behind the first row at ``least`` or more."""
        left, right = at.copy(), at.copy()
        for k in reversed(range(len(self.levels))):
            minima, step = self.levels[k], 1 << k
            start = np.maximum(left - step + 1, 0)
            left -= step * ((left >= step) & (minima[np.minimum(start, len(minima) - 1)] >= least))
            start = np.minimum(right + 1, len(minima) - 1)
            right += step * ((right + step < len(self.levels[0])) & (minima[start] >= least))
        return left, right


def _shared_turns(keys: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each row the number of leading turns that equal those of the row before it; 0 for the first."""
    shared, live = np.zeros(len(length), np.int64), np.arange(1, len(length))
    while len(live):
        live = live[shared[live] < np.minimum(length[live], length[live - 1])]
        live = live[keys[first[live] + shared[live]] == keys[first[live - 1] + shared[live]]]
        shared[live] += 1
    return shared


def _prefix_keys(keys: np.ndarray, depth: int) -> list[bytes]:
    """Names of the first ``depth + 1`` prefixes of one conversation, the same in every slice."""
    state, names = hashlib.sha256(), []
    for key in [b"", *keys[:depth]][:depth + 1]:
        state.update(key)
        names.append(state.digest())
    return names


def slice_nodes(rows: pa.Table, before: int, after: int, number: int = 0) -> pa.RecordBatch:
    """All nodes with members in one slice of sorted conversations, as far as the slice knows them.

    ``before`` and ``after`` are the turns that the slice's first and last row share with their
    neighbours outside, -1 where there is none. A node that crosses a border has a ``key``.
    """
    ids, n = rows["conv_id"].to_numpy(), len(rows)
    length = pc.list_value_length(rows["bytes"]).to_numpy().astype(np.int64)
    first = np.cumsum(length) - length
    total = np.concatenate([[0], np.cumsum(pc.list_flatten(rows["bytes"]).to_numpy())])
    keys = np.frombuffer(b"".join(rows["path"].to_pylist()), f"V{_DIGEST_BYTES}")
    shared = _shared_turns(keys, first, length)
    reach, shared[0] = SparseMinimum(shared.copy()), before

    known = np.where(np.arange(n) == 0, -1, shared)  # each row begins the nodes below what it shares
    at = np.repeat(np.arange(n), length - known)
    depth = np.arange(len(at)) + 1 - np.repeat(np.cumsum(length - known) - length, length - known)
    left, right = reach.extents(at, depth)
    above_left, above_right = reach.extents(at, depth - 1)

    text = lambda row, turns: total[first[row] + np.maximum(turns, 0)] - total[first[row]]
    sums = lambda values: np.concatenate([[0], np.cumsum(values)])
    repeated, leaves = sums(text(np.arange(n), shared)), sums(np.append(shared[1:], after) < length)
    forks = np.flatnonzero((shared < length) & (np.arange(n) > 0))
    forks = np.sort(shared[forks] * n + forks)
    later = np.searchsorted(forks, depth * n + right, "right") - np.searchsorted(forks, depth * n + left, "right")
    members = right - left + 1
    saved = repeated[right + 1] - repeated[left + 1] + text(left, np.maximum(shared[left], depth - 1)) - members * text(left, depth - 1)

    starts = np.flatnonzero((shared < length) | (np.arange(n) == 0))
    runs = pa.ListArray.from_arrays(pa.array(np.append(starts, n), pa.int32()), pc.cast(pa.array(ids), pa.string()))
    own_run = pa.array(np.searchsorted(starts, left), mask=length[left] != depth)
    names = pa.array(_prefix_keys(keys[first[0]:], before) + _prefix_keys(keys[first[-1]:], after), pa.binary())

    def crossing(left: np.ndarray, right: np.ndarray, depth: np.ndarray) -> pa.Array:
        early, late = (left == 0) & (depth <= before), (right == n - 1) & (depth <= after)
        return names.take(pa.array(np.where(early, depth, before + 1 + depth), mask=(depth < 0) | ~(early | late)))

    lowest = SparseMinimum(ids)
    return pa.RecordBatch.from_arrays([
        crossing(left, right, depth), crossing(above_left, above_right, depth - 1), pc.binary_join(runs, ",").take(own_run),
        pa.array(np.full(len(at), number)), pa.array(lowest.between(left, right)), pa.array(depth),
        pa.array(lowest.between(above_left, above_right), mask=depth == 0), pa.array(members),
        pa.array(later + ((shared[left] <= depth) & (depth < length[left]))), pa.array(leaves[right + 1] - leaves[left]),
        pa.array(saved)], schema=_PARTS)


def _end_digests(parts: DataFrame) -> DataFrame:
    """``key`` and the digest of its ids over all slices, read in order and never held together."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()))
        for key, own in groupby(rows, lambda row: row[0]):
            state = hashlib.sha256(next(own)[1])
            for _, ids in own:
                state.update(b"," + ids)
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "digest"])

    ordered = parts.where("ends is not null").select("key", "ends", "slice").repartition("key").sortWithinPartitions("key", "slice")
    return ordered.mapInArrow(digest, "key binary, digest string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node, which is a distinct sequence of first turns; the root is the empty one.

    ``conversations`` has one row per conversation as ``turn_lists`` makes them; null or empty ``turns``
    belong to the root alone. Columns: ``conv_id``, the smallest member; ``depth`` in turns;
    ``parent_conv_id``; ``n_convs`` members; ``n_children``; ``n_leaves`` below or at the node;
    ``saved_tokens``, the text bytes that need no second computation when every node at or below this one
    is computed once; ``ends_sha256``, digest of the ids of members without further turns, ascending and
    joined by commas. Equal rows count each; an empty table has no nodes; other columns are ignored.

    A conversation is one row of about 24 bytes a turn. The first and last row of each slice pass through
    the driver, like the bounds by which Spark deals the rows.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    path = F.unhex(F.coalesce(F.array_join("turns.digest", ""), F.lit("")))
    rows = conversations.select("conv_id", path.alias("path"), F.coalesce("turns.bytes", F.array().cast("array<bigint>")).alias("bytes"))
    rows = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    edges = rows.groupBy(F.spark_partition_id().alias("slice")).agg(F.min("path").alias("low"), F.max("path").alias("high")).orderBy("slice").collect()
    common = [len(os.path.commonprefix([a.high, b.low])) // _DIGEST_BYTES for a, b in zip(edges, edges[1:])]
    borders = {edge.slice: pair for edge, pair in zip(edges, zip([-1, *common], [*common, -1]))}

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        if number in borders:
            yield slice_nodes(pa.Table.from_batches(batches), *borders[number], number)

    parts = materialize(rows.mapInArrow(find, _PARTS_SQL), "trie-nodes")
    crossing = parts.where("key is not null")
    merged = crossing.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                         *(F.sum(c).alias(c) for c in _SUMS)).join(_end_digests(crossing), "key", "left")
    merged = materialize(merged, "trie-crossing")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = parts.where("key is null").withColumn("digest", F.sha2("ends", 256))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    below = inner.where("parent_key is not null").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True).join(parents, "parent_key", "left")
    return inner.where("parent_key is null").select(columns).unionByName(below.select(columns))
