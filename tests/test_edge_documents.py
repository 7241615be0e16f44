"""Hand-written launch documents with known answers: nulls, empty objects, day-boundary gaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from launchframe.functions.columns import parse_utc_instant
from launchframe.plans import analysis, reuse, tables
from launchframe.schemas import LAUNCH_DOC_DDL

# Made-up documents for the test; fields left out read as null under the declared schema.
DOCS = [
    '{"id":"L1","name":"One","date_utc":"2020-01-01T23:00:00.000Z","success":true,"launchpad":"A",'
    '"details":"a \\"quoted\\", two\\nline note","fairings":{"ships":["S1","S2"],"reused":false},'
    '"links":{"patch":{"small":"s1","large":"l1"},"webcast":"w1"},"cores":[{"core":"C1","flight":1}],'
    '"failures":[],"payloads":["P1"]}',
    '{"id":"L2","name":"Two","date_utc":"2020-02-20T01:00:00.000Z","success":true,"launchpad":"A","details":"",'
    '"fairings":{"ships":[],"reused":true},"links":{"patch":null,"webcast":null},'
    '"cores":[{"core":"C1","flight":2},{"core":"C2","flight":1}],"failures":[],"payloads":["P2","P3"]}',
    '{"id":"L3","name":"Three","date_utc":"2020-04-09T01:00:00.000Z","success":false,"launchpad":"A","details":null,'
    '"fairings":{},"links":{},"cores":[{"core":"C1","flight":3},{"core":null,"flight":null}],'
    '"failures":[{"time":33,"reason":"engine"}],"payloads":[null]}',
    '{"id":"L4","name":null,"date_utc":"2020-02-21T00:30:00.000Z","success":null,"launchpad":"B","details":"\\\\N",'
    '"fairings":{"ships":null,"reused":null},"cores":[{"core":"C2","flight":2},{"core":null,"flight":null}],'
    '"failures":[],"payloads":[]}',
    '{"id":"L5","name":"Five","date_utc":"2021-01-01T00:00:00.000Z","success":true,"launchpad":null,'
    '"details":" padded ","fairings":null,"cores":[],"failures":[],"payloads":[]}',
    '{"id":null,"name":"Ghost","date_utc":"2021-06-01T00:00:00.000Z","success":true,"launchpad":"B",'
    '"details":null,"cores":[{"core":"C2","flight":3}],"failures":[],"payloads":["P9"]}',
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.schema(LAUNCH_DOC_DDL).json(spark.sparkContext.parallelize(DOCS, 3))


def _loaded(docs):
    launches = tables.launches_table(docs).withColumn("date_utc", parse_utc_instant("date_utc"))
    return tables.cores_table(docs), launches


def test_table_sizes(docs):
    counts = {r.table_name: r.row_count for r in tables.row_count_manifest(tables.normalize(docs)).collect()}
    assert counts == {"launches": 5, "details": 5, "cores": 5, "fairings": 4, "links": 3,
                      "failures": 1, "payloads": 4}


def test_fairings_ship_text(docs):
    got = {r.launch_id: r.ships for r in tables.fairings_table(docs).collect()}
    assert got == {"L1": "S1,S2", "L2": "", "L3": None, "L4": None}


def test_payloads_keep_null_parent(docs):
    got = sorted((r.launch_id or "", r.payload_id) for r in tables.payloads_table(docs).collect())
    assert got == [("", "P9"), ("L1", "P1"), ("L2", "P2"), ("L2", "P3")]


def test_cores_outer_keeps_nulls_and_empty(docs):
    assert tables.cores_outer(docs).count() == 8


def test_quick_reuse_uses_calendar_days(docs):
    cores, launches = _loaded(docs)
    got = sorted((r.core, r.days_between) for r in reuse.quick_reuse(reuse.dated_uses(cores, launches)).collect())
    assert got == [("C1", 49), ("C2", 1)]
    gaps = sorted((r.core, r.days_calendar, r.days_elapsed) for r in reuse.gap_days(
        reuse.adjacent_uses(reuse.dated_uses(cores, launches))).collect())
    assert gaps == [("C1", 49, 49), ("C1", 50, 49), ("C2", 1, 0)]


def test_mean_turnaround_pools_elapsed_days(docs):
    assert analysis.mean_turnaround(docs).first().avg_days == pytest.approx(98 / 3)


def test_periods_and_sites(docs):
    assert [tuple(r) for r in analysis.launches_per_year(docs).collect()] == [(2020, 4), (2021, 1)]
    labels = {r.label: r.launch_count for r in analysis.busiest_months(docs).collect()}
    assert labels == {"2020-2": 2, "2020-1": 1, "2020-4": 1, "2021-1": 1}
    sites = {r.launchpad: (r.total, r.successful) for r in analysis.launchpad_success_rate(docs).collect()}
    assert sites == {"A": (3, 2), "B": (1, 0)}


def test_parse_utc_instant_edge_cases(spark):
    rows = [("2020-01-01T18:00:00.000-05:00",), ("2020-01-01T23:00:00Z",), ("2020-01-01T23:00:00+00:00",),
            ("2020-01-01 23:00:00",), ("2020-01-01T23:00:00.1234567Z",), ("2020-02-30T00:00:00Z",),
            ("2020-01-01",), ("junk",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(parse_utc_instant("t").alias("u"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.u for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    t = dt.datetime(2020, 1, 1, 23, 0)
    assert got == [t, t, t, t, dt.datetime(2020, 1, 1, 23, 0, 0, 123456), None, None, None, None]


def test_sequence_is_independent_of_partitioning(spark):
    # One hot entity spread over many slices, plus ties and a null entity.
    from launchframe.operators.sequences import sequence_within
    rows = [("hot", i // 3, f"x{i % 3}") for i in range(300)] + [("cold", 1, "a"), ("cold", 0, "b"), (None, 5, "z")]
    df = spark.createDataFrame(rows, "e string, t int, k string")
    for slices in (1, 7, 32):
        out = sequence_within(df, "e", [F.col("t").asc_nulls_last(), F.col("k").asc()], ["t", "k"],
                              slices=slices).collect()
        by = {(r.e, r.position): (r.t, r.k, r.previous_t, r.previous_k) for r in out if r.e is not None}
        hot = [by[("hot", p)] for p in range(1, 301)]
        assert [(t, k) for t, k, _, _ in hot] == sorted((i // 3, f"x{i % 3}") for i in range(300))
        assert all(hot[i][2:] == hot[i - 1][:2] for i in range(1, 300)) and hot[0][2:] == (None, None)
        assert by[("cold", 1)] == (0, "b", None, None) and by[("cold", 2)] == (1, "a", 0, "b")
        assert [r.position for r in out if r.e is None] == [None]
