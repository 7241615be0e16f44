"""Sinks round-trip their input exactly, replace what they overwrite, and prune dated reads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from launchframe.operators.quality import QualityCheckFailed
from launchframe.plans import pipeline
from launchframe.plans.tables import all_rows, normalize, normalize_all, read_normalized, row_count_manifest
from launchframe.sources.files import read_snapshot, write_csv
from tests.compare import norm


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="launchframe-sinks-"), name)


def _multiset(df):
    return Counter(repr(norm(r)) for r in df.collect())


def test_csv_round_trip_keeps_awkward_text(spark, data_dir):
    src = spark.read.parquet(f"{data_dir}/odd/loaded_launches.parquet")
    back = pipeline.sink_csv(src, _fresh("csv"))
    assert back.schema == src.schema
    want = src.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string"
                        else F.col(f.name) for f in src.schema.fields])
    assert _multiset(back) == _multiset(want)


def test_csv_dialect_quotes_only_what_needs_it(spark):
    # Made-up values exercising every quoting rule.
    df = spark.createDataFrame([("plain", ' pad ', 'a,b', 'say "hi"', "two\nlines", "", None)],
                               "a string, b string, c string, d string, e string, f string, g string")
    path = _fresh("dialect")
    write_csv(df.coalesce(1), path)
    files = [f for f in os.listdir(path) if f.endswith(".txt")]
    text = "".join(open(os.path.join(path, f)).read() for f in files)
    assert text == 'a,b,c,d,e,f,g\nplain," pad ","a,b","say ""hi""","two\nlines","",\n'


def test_raw_json_archive_round_trips_and_replaces(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/launch_docs.parquet")
    path = _fresh("raw")
    pipeline.sink_raw_json(docs, path)
    back = pipeline.sink_raw_json(docs, path)
    assert back.schema.simpleString() == docs.schema.simpleString()
    assert _multiset(back) == _multiset(docs)


def test_table_set_manifest_equals_normalised_counts_and_is_idempotent(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/launch_docs.parquet")
    root = _fresh("processed")
    first = {r.table_name: r.row_count for r in pipeline.sink_table_set(docs, root).collect()}
    second = {r.table_name: r.row_count for r in pipeline.sink_table_set(docs, root).collect()}
    want = {r.table_name: r.row_count for r in row_count_manifest(normalize(docs)).collect()}
    assert first == second == want


def test_snapshot_rerun_replaces_only_its_date(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/launch_docs.parquet")
    root = _fresh("snapshots")
    d1, d2 = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
    for d in (d1, d1, d2):
        pipeline.sink_daily_snapshot(docs, root, d)
    want = {r.table_name: r.row_count for r in row_count_manifest(normalize(docs)).collect()}
    got = {(r.run_date, r.table_name): r.row_count for r in pipeline.snapshot_counts(spark, root).collect()}
    assert got == {(d, t): n for d in (d1, d2) for t, n in want.items()}
    # An empty batch still replaces its date, which then reports 0 rows for every table.
    pipeline.sink_daily_snapshot(docs.limit(0), root, d2)
    after = {(r.run_date, r.table_name): r.row_count for r in pipeline.snapshot_counts(spark, root).collect()}
    assert after == {**{(d1, t): n for t, n in want.items()}, **{(d2, t): 0 for t in want}}


def test_partitioned_read_prunes_other_dates(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/launch_docs.parquet")
    root = _fresh("snapshots")
    d1, d2 = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
    pipeline.sink_daily_snapshot(docs, root, d1)
    pipeline.sink_daily_snapshot(docs.where("id is not null").limit(3), root, d2)
    for file in os.listdir(f"{root}/launches/run_date=2026-12-01"):
        with open(f"{root}/launches/run_date=2026-12-01/{file}", "w") as broken:
            broken.write("made up, so that opening any file of this date fails")
    df = read_snapshot(spark, root, "launches", d2)
    assert all("/run_date=2026-12-02/" in f for f in df.inputFiles())
    assert df.count() == 3
    assert {r.run_date for r in df.select("run_date").distinct().collect()} == {d2}


def test_daily_load_counts_and_gates(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/launch_docs.parquet")
    cat = spark.read.parquet(f"{data_dir}/odd/warehouse_columns.parquet")
    work = _fresh("daily")
    out = {r.table_name: r for r in pipeline.daily_launch_load(
        docs, cat, f"{work}/raw", f"{work}/zone", f"{work}/wh", dt.date(2026, 12, 1)).collect()}
    want = {r.table_name: r.row_count for r in row_count_manifest(normalize(docs)).collect()}
    assert {t: r.staged_rows for t, r in out.items()} == want
    assert out["launches"].loaded_rows == want["launches"] and out["cores"].loaded_rows == want["cores"]
    assert all(out[t].loaded_rows is None for t in want if t not in ("launches", "cores"))
    # A catalogue the staged launches do not match fails the run before anything is loaded.
    bad_cat = cat.withColumn("column_name", F.when(F.col("column_name") == "rocket", F.lit("vehicle"))
                             .otherwise(F.col("column_name")))
    work2 = _fresh("daily-bad")
    with pytest.raises(QualityCheckFailed):
        pipeline.daily_launch_load(docs, bad_cat, f"{work2}/raw", f"{work2}/zone", f"{work2}/wh", dt.date(2026, 12, 1))
    assert not os.path.exists(f"{work2}/wh")


def test_daily_load_retried_and_next_day(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/launch_docs.parquet")
    cat = spark.read.parquet(f"{data_dir}/odd/warehouse_columns.parquet")
    work = _fresh("daily-twice")

    def load(docs, day):
        pipeline.daily_launch_load(docs, cat, f"{work}/raw", f"{work}/zone", f"{work}/wh", dt.date(2026, 12, day))
        return spark.read.parquet(f"{work}/wh/launches").count()

    once = load(docs, 1)
    assert once > 0 and load(docs, 1) == once
    assert load(docs.withColumn("name", F.lit("corrected")), 1) == once
    assert {r.name for r in spark.read.parquet(f"{work}/wh/launches").select("name").distinct().collect()} == {"corrected"}
    assert load(docs, 2) == 2 * once
    assert load(docs.withColumn("cores", F.when(F.lit(False), F.col("cores"))), 3) == 3 * once


def test_one_pass_writes_the_same_rows_as_the_single_tables(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/odd/launch_docs.parquet")
    counts = normalize_all(docs, f"{tmp_path}/a")
    assert sorted(counts.collect()) == sorted(row_count_manifest(normalize(docs)).collect())
    for table, built in normalize(docs).items():
        written = read_normalized(spark, f"{tmp_path}/a", table)
        assert written.columns == built.columns
        assert sorted(map(repr, written.collect())) == sorted(map(repr, built.collect())), table
    assert {r.row_count for r in normalize_all(docs.limit(0), f"{tmp_path}/b").collect()} == {0}
    assert all_rows(docs)._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
