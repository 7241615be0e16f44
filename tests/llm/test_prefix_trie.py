"""Every node of the trie against one built turn by turn. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from launchframe.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
LISTS = "conv_id long, turns array<struct<digest:string,bytes:bigint>>"


def _expected(rows, turnless=()):
    known = {c: [] for c in turnless}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            known.setdefault(conv, []).append((role or "", text or ""))
    members: dict = {}
    for conv, turns in known.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = {path: {"n_children": 0, "n_leaves": 0, "saved": 0} for path in members}
    for path in members:
        nodes[path[:-1]]["n_children"] += path != ()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            above = nodes[path[:depth]]
            above["n_leaves"] += nodes[path]["n_children"] == 0
            above["saved"] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted((min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), node["n_children"], node["n_leaves"], node["saved"],
                   hashlib.sha256(",".join(map(str, sorted(c for c in convs if len(known[c]) == len(path)))).encode()).hexdigest())
                  for (path, convs), node in zip(members.items(), nodes.values()))


def _found(nodes):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
                  for r in nodes.collect())


def _conversations(seed):
    rng = random.Random(seed)
    texts = ["hello", "hallo é", "", None, "what is it?"]
    rows = [(c, t, rng.choice(["user", "assistant", None]) if t else "system", rng.choice(texts[:2 + t % 4]), "x")
            for c in range(200) for t in range(rng.randrange(1, 7))]
    rows += [(c, t, "user", "copied", "x") for c in range(300, 420) for t in range(3)]  # one conversation, many copies
    rows += [(500, t, "user", "copied", "x") for t in range(300)] + [(None, 0, "user", "no id", "x"), (501, None, "user", "copied", "x")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_nodes_equal_a_plain_trie(spark, slices):
    rows = _conversations(slices)
    lists = trie.turn_lists(spark.createDataFrame(rows, SCHEMA))
    lists = lists.unionByName(spark.createDataFrame([(900, None), (901, []), (-3, [])], LISTS))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(slices))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert _found(trie.prefix_trie(lists)) == _expected(rows, [900, 901, -3])
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_repeated_turn_numbers_and_rows_have_one_order(spark):
    rows = [(1, 0, "user", "b", "x"), (1, 0, "user", "a", "x"), (1, 0, "user", "a", "x"), (2, 0, "user", "a", "x"), (2, 0, "user", "b", "x"), (2, 0, "user", "a", "x")]
    found = _found(trie.prefix_trie(trie.turn_lists(spark.createDataFrame(rows, SCHEMA))))
    assert [r[1] for r in found] == [0, 1, 2, 3] and {r[3] for r in found} == {2}


def test_empty_tables(spark):
    lists = trie.turn_lists(spark.createDataFrame([], SCHEMA))
    assert trie.prefix_trie(lists).count() == 0
    assert len(_found(trie.prefix_trie(spark.createDataFrame([(5, None)], LISTS)))) == 1


def test_range_minimum_and_extents():
    rng = np.random.default_rng(1)
    for n in [1, 2, 3, 17, 64]:
        values = rng.integers(0, 5, n)
        table = trie.SparseMinimum(values)
        first = rng.integers(0, n, 50)
        last = np.minimum(n - 1, first + rng.integers(0, n, 50))
        assert list(table.between(first, last)) == [values[a:b + 1].min() for a, b in zip(first, last)]
        least = rng.integers(-1, 6, 50)
        for at, low, left, right in zip(first, least, *table.extents(first, least)):
            assert left == max([i + 1 for i in range(at) if values[i + 1] < low], default=0)
            assert right == min([i - 1 for i in range(at + 1, n) if values[i] < low], default=n - 1)
