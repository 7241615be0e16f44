"""Queries without SQL of their own, checked against brute force in plain Python or DuckDB."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from launchframe.plans import feed, load
from tests.compare import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_profile_counts_nulls_per_column(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {(r.table_name, r.column_name): r for r in load.dq_schema_profile_job(spark, root).collect()}
    con = duck(root)
    for table, name in (("launches", "loaded_launches"), ("cores", "loaded_cores")):
        cols = [c[0] for c in con.execute(f"DESCRIBE {name}").fetchall()]
        rows = con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        for pos, c in enumerate(cols, start=1):
            nulls = con.execute(f'SELECT count(*) FROM {name} WHERE "{c}" IS NULL').fetchall()[0][0]
            r = got[(table, c)]
            assert (r.position, r.row_count, r.null_count) == (pos, rows, nulls)
    assert len(got) == sum(len(con.execute(f"DESCRIBE {n}").fetchall()) for n in ("loaded_launches", "loaded_cores"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_documents_match_python_json(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = sorted(((r.delivery_id, r.id, r.name, r.success, r.fairings is None,
                   None if r.cores is None else len(r.cores))
                  for r in feed.scan_json_documents_job(spark, root).collect()), key=repr)
    want = []
    for delivery_id, body in duck(root).execute("SELECT delivery_id, body FROM launch_feed").fetchall():
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        cores = doc.get("cores")
        want.append((delivery_id, doc.get("id"), doc.get("name"), doc.get("success"), doc.get("fairings") is None,
                     None if cores is None else len(cores)))
    assert got == sorted(want, key=repr)


def test_inferred_scan_reads_every_launch_record(spark, data_dir):
    import csv
    import io
    root = f"{data_dir}/sf0.01"
    df = load.scan_csv_inferred_job(spark, root)
    records = sum(len([r for r in csv.reader(io.StringIO(body)) if r]) - 1 for (body,) in duck(root).execute(
        "SELECT body FROM staged_csv WHERE table_name = 'launches'").fetchall())
    assert df.count() == records
    assert "object_key" in df.columns and dict(df.dtypes)["launch_id"] == "string"
    assert dict(df.dtypes)["success"] == "boolean"


def test_inferred_scan_binds_each_object_by_its_own_header(spark, tmp_path):
    staged = spark.createDataFrame([("a", "launches", "launch_id,flight\nL1,7\nL2,\n"), ("b", "launches", "extra,launch_id\ntrue,L3\n"),
                                    ("c", "cores", "core\nC1\n")], "object_key string, table_name string, body string")
    staged = staged.selectExpr("*", "date'2026-12-01' AS run_date")
    df = load.scan_csv_inferred(staged, str(tmp_path / "rows"))
    assert dict(df.dtypes) == {"launch_id": "string", "flight": "int", "extra": "boolean", "object_key": "string"}
    rows = {r.launch_id: (r.flight, r.extra, r.object_key) for r in df.collect()}
    assert rows == {"L1": (7, None, "a"), "L2": (None, None, "a"), "L3": (None, True, "b")}


def test_range_slices_spread_a_hot_key(spark):
    # The skew-safe sequence relies on this: a key holding a third of the rows spans many slices.
    rows = [("hot", i) for i in range(3000)] + [(f"k{i % 300}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "e string, t int").repartitionByRange(8, "e", "t")
    spans = (df.select("e", F.spark_partition_id().alias("p")).groupBy("e").agg(F.countDistinct("p").alias("n"))
             .where("e = 'hot'").first().n)
    assert spans >= 3
