"""Codes and codebooks against a plain search over all entries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from launchframe.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _plain(rows, parts, entries, rounds):
    """The same codebooks and codes by brute force, in Python's own integers."""
    kept = [(i, [math.floor(1024 * np.float32(x)) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def assign(p, point):
        return min((sum((int(a) - int(b)) ** 2 for a, b in zip(point, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups: dict = {}
            for v in cut:
                groups.setdefault(assign(p, v[p])[1], []).append(v[p])
            for k, group in groups.items():
                books[p][k] = [sum(xs) // len(group) for xs in zip(*group)]
    codes = {i: [assign(p, v[p]) for p in range(parts)] for (i, _), v in zip(kept, cut)}
    return books, {i: (bytes(k for _, k in found), sum(d for d, _ in found)) for i, found in codes.items()}


@pytest.mark.parametrize("entries, spread", [(16, 0.3), (5, 0.003), (256, 0.1)])
def test_equal_to_a_plain_search(spark, entries, spread):
    rng = np.random.default_rng(entries)
    rows = [(i, [float(x) for x in rng.normal(i % 3, spread, 8)], i % 4 or None, "x") for i in range(150)]
    rows += [(200 + i, rows[3][1], 1, "x") for i in range(40)]  # many copies of one vector
    rows += [(-1, None, 1, "x"), (-2, [1.0, None] * 4, 1, "x"), (-3, [float("nan")] * 8, 1, "x"), (-4, [float("-inf")] * 8, 1, "x"), (-5, [], 1, "x")]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), 4, entries, 3)
    books, codes = _plain(rows, 4, entries, 3)
    assert found.codebooks.tolist() == books
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.codes.collect()} == codes


def test_walk_finds_the_nearest_with_ties():
    rng = np.random.default_rng(4)
    for size in [1, 2, 30, 256]:
        entries, points = rng.integers(-3, 4, (size, 3)), rng.integers(-4, 5, (500, 3))
        distances = ((points[:, None] - entries[None]) ** 2).sum(2)
        nearest, distance = vector_codes.NeighbourLists(entries).nearest(points)
        assert (nearest == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_other_lengths_large_numbers_and_empty_tables(spark):
    rows = [(0, [1e30, -1e30, 0.5], None, "x"), (1, [1.0], 2, "x"), (None, [0.0, 0.0, 0.0], 2, "x"), (0, [1e30, -1e30, 0.5], None, "x")]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id is None, r.error) for r in found.codes.collect()) == [(False, 0), (False, 0), (True, 0)]
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA)).codes.count() == 0
