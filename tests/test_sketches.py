"""Approximate queries stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import math

import pytest

from launchframe.operators.sketches import heavy_hitters, misra_gries_reduce
from launchframe.plans import reuse
from tests.compare import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_cores_per_year_within_five_percent(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {r.launch_year: (r.uses, r.distinct_cores)
           for r in reuse.approx_distinct_cores_per_year_job(spark, root).collect()}
    exact = dict(((y, (u, d)) for y, u, d in duck(root).execute("""
        SELECT year(l.date_utc), count(*), count(DISTINCT c.core)
        FROM loaded_cores c JOIN loaded_launches l ON c.launch_id = l.launch_id
        WHERE l.date_utc IS NOT NULL GROUP BY 1""").fetchall()))
    assert set(got) == set(exact)
    for year, (uses, distinct) in exact.items():
        assert got[year][0] == uses
        assert abs(got[year][1] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_turnaround_quantiles_rank_error(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {r.rocket: r for r in reuse.approx_turnaround_quantiles_job(spark, root).collect()}
    rows = duck(root).execute("""
        WITH u AS (SELECT c.core, l.launch_id, l.date_utc, l.rocket,
                          row_number() OVER (PARTITION BY c.core ORDER BY l.date_utc NULLS LAST, l.launch_id, l.rocket NULLS LAST) AS n
                   FROM loaded_cores c JOIN loaded_launches l ON c.launch_id = l.launch_id)
        SELECT cur.rocket, date_diff('day', prev.date_utc::DATE, cur.date_utc::DATE) AS gap
        FROM u cur JOIN u prev ON cur.core = prev.core AND cur.n = prev.n + 1
        WHERE cur.rocket IS NOT NULL AND prev.date_utc IS NOT NULL AND cur.date_utc IS NOT NULL""").fetchall()
    gaps: dict[str, list[int]] = {}
    for rocket, gap in rows:
        gaps.setdefault(rocket, []).append(gap)
    assert set(got) == set(gaps)
    for rocket, values in gaps.items():
        values.sort()
        n = len(values)
        assert got[rocket].gaps == n
        for q, est in [(0.5, got[rocket].p50_days), (0.9, got[rocket].p90_days)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, f"{est} is not a gap of {rocket}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_cores_threshold(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {r.core: r.approx_uses for r in reuse.approx_heavy_cores_job(spark, root).collect()}
    counts = dict(duck(root).execute("SELECT core, count(*) FROM loaded_cores GROUP BY core").fetchall())
    n = sum(counts.values())
    for core, c in counts.items():
        if c >= 0.05 * n:
            assert core in got
        if c < 0.8 * 0.05 * n:
            assert core not in got
    for core, est in got.items():
        assert abs(est - counts[core]) <= 0.01 * n


def test_heavy_hitters_find_a_third_share_key(spark):
    # One key holds a third of the rows, spread over many partitions; others are rare.
    rows = [("hot",)] * 300 + [(f"k{i % 450}",) for i in range(600)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r.k: r.approx_uses for r in heavy_hitters(df, "k", 0.05).collect()}
    assert got == {"hot": 300}


def test_misra_gries_reduce_keeps_k_counters():
    counts = {"a": 10, "b": 5, "c": 3, "d": 1}
    assert misra_gries_reduce(counts, 2) == {"a": 7, "b": 2}
    assert misra_gries_reduce({"a": 1}, 2) == {"a": 1}
