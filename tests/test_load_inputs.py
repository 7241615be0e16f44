"""Staged loads, dates, JSON bodies and summaries on unusual inputs. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from launchframe.functions.cells import fits_type, typed_cell
from launchframe.functions.columns import parse_utc_instant
from launchframe.operators.sketches import heavy_hitters
from launchframe.plans.feed import is_json_object
from launchframe.plans.load import load_append
from launchframe.sources.files import write_csv

CATALOGUE = [(t, c, i, "character varying(256)", "YES") for t, c, i in (
    ("launches", "launch_id", 1), ("launches", "name", 2), ("cores", "core", 1), ("cores", "launch_id", 2))]


def test_load_decides_by_its_own_tables(spark, tmp_path):
    day = lambda d: dt.date(2026, 12, d)
    staged = [("a", "launches", day(1), "launch_id,name\nL1,Demo\n"),  # no cores staged
              ("b", "launches", day(2), "launch_id,name\nL2,Demo\n"), ("c", "cores", day(2), "core,launch_id\nC1,L2\n"),
              ("d", "payloads", day(2), "payload\nP1\n"),
              ("e", "launches", day(3), "launch_id,name\nL3,Demo\n"), ("f", "cores", day(3), ""),
              ("g", "launches", day(4), ",launch_id,name\n0,L4,Demo\n")]
    got = load_append(spark.createDataFrame(staged, "object_key string, table_name string, run_date date, body string"),
                      spark.createDataFrame(CATALOGUE, "table_name string, column_name string, ordinal_position long, "
                                                       "data_type string, is_nullable string"), str(tmp_path))
    loaded = {(r.run_date.day, r.table_name): (r.staged_rows, r.loaded_rows) for r in got.collect()}
    assert loaded == {(1, "launches"): (1, 1), (1, "cores"): (0, 0), (2, "launches"): (1, 1), (2, "cores"): (1, 1),
                      (3, "launches"): (1, 0), (3, "cores"): (0, 0), (4, "launches"): (1, 0), (4, "cores"): (0, 0)}
    assert {r.launch_id for r in spark.read.parquet(f"{tmp_path}/launches").collect()} == {"L1", "L2"}


def test_strict_dates_objects_and_numbers(spark):
    good, bad = "2026-01-01T00:00:00Z", ["2026-01-01T00:00:00Z\n", "2026-01-01T00:00:00+99:99"]
    dates = spark.createDataFrame([(t,) for t in [good, *bad]], "t string").select(parse_utc_instant("t").isNotNull()).collect()
    assert [r[0] for r in dates] == [True, False, False]
    bodies = ['{"id":"a"}', ' {"id":"a"}\n', '{"id":"a"} xyz', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', "[]", "", None]
    found = spark.createDataFrame([(b,) for b in bodies], "b string").select(F.coalesce(is_json_object("b"), F.lit(False))).collect()
    assert [r[0] for r in found] == [True, True] + [False] * 6
    number = F.lit("double precision")
    cells = spark.createDataFrame([("1.5",), ("x",)], "c string").select(fits_type(F.col("c"), number), typed_cell(F.col("c"), "double precision"))
    assert [tuple(r) for r in cells.collect()] == [(True, 1.5), (False, None)]


def test_no_heavy_value(spark):
    distinct = spark.createDataFrame([(f"k{i}",) for i in range(500)], "k string").repartition(9)
    assert heavy_hitters(distinct, "k", 0.05).count() == 0
    assert heavy_hitters(distinct.where("k = 'k1'"), "k", 0.05).collect() == [("k1", 1)]
    assert heavy_hitters(distinct.limit(0), "k", 0.05).count() == 0


def test_empty_table_keeps_its_header(spark, tmp_path):
    write_csv(spark.range(5).where("id > 7").select("id", F.lit("x").alias("name")), str(tmp_path / "csv"))
    assert spark.read.option("header", True).csv(str(tmp_path / "csv")).columns == ["id", "name"]
