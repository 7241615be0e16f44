"""Each load check catches a defect planted in small made-up staged objects and tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from launchframe.operators.quality import QualityCheckFailed
from launchframe.plans import load

D1, D2 = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
CATALOGUE = [("launches", "launch_id", 1, "character varying(256)", "NO"),
             ("launches", "flight_number", 2, "integer", "YES"),
             ("launches", "success", 3, "boolean", "YES"),
             ("launches", "date_utc", 4, "timestamp without time zone", "NO"),
             ("cores", "core", 1, "character varying(8)", "NO"),
             ("cores", "launch_id", 2, "character varying(256)", "NO")]

# Made-up staged objects: run D1 is clean; run D2 has valid launches but a core id longer than
# the catalogue allows.
OBJECTS = [
    ("p/run_date=2026-12-01/launches_data/a.csv", "launches", D1,
     'launch_id,flight_number,success,date_utc\nL1,12.0,True,2020-01-01T23:00:00.000Z\n'
     'L2,,false,"2020-02-20 01:00:00"\n'),
    ("p/run_date=2026-12-01/cores_data/a.csv", "cores", D1, "core,launch_id\nC1,L1\nC1,L2\n"),
    ("p/run_date=2026-12-02/launches_data/a.csv", "launches", D2,
     "launch_id,flight_number,success,date_utc\nL3,3,TRUE,2021-01-01T00:00:00+00:00\n"),
    ("p/run_date=2026-12-02/cores_data/a.csv", "cores", D2, "core,launch_id\nC-TOO-LONG,L3\n"),
]


@pytest.fixture()
def staged(spark):
    return spark.createDataFrame(OBJECTS, "object_key string, table_name string, run_date date, body string")


@pytest.fixture()
def catalogue(spark):
    return spark.createDataFrame(CATALOGUE, "table_name string, column_name string, ordinal_position bigint, "
                                            "data_type string, is_nullable string")


def test_run_with_a_bad_object_loads_neither_table(spark, staged, catalogue):
    wh = os.path.join(tempfile.mkdtemp(prefix="launchframe-wh-"), "warehouse")
    got = {(r.run_date, r.table_name): (r.staged_rows, r.loaded_rows)
           for r in load.load_append(staged, catalogue, wh).collect()}
    assert got == {(D1, "launches"): (2, 2), (D1, "cores"): (2, 2), (D2, "launches"): (1, 0), (D2, "cores"): (1, 0)}
    launches = spark.read.parquet(f"{wh}/launches")
    assert sorted(r.launch_id for r in launches.collect()) == ["L1", "L2"]
    assert {r.flight_number for r in launches.collect()} == {12, None}
    assert spark.read.parquet(f"{wh}/cores").count() == 2
    # A second load of the same staged objects appends again: the row-count check then fails.
    load.load_append(staged, catalogue, wh)
    assert spark.read.parquet(f"{wh}/launches").count() == 4
    with pytest.raises(QualityCheckFailed):
        load.check_row_counts(staged.where(F.col("run_date") == D1), spark.read.parquet(f"{wh}/launches"),
                              spark.read.parquet(f"{wh}/cores"))


def test_type_conformance_counts_planted_values(spark, catalogue):
    # Made-up object: 'abc' and '1.5' do not fit an integer, '1.0' does.
    body = "launch_id,flight_number,success,date_utc\nA,abc,true,2020-01-01T00:00:00Z\nB,1.5,maybe,x\nC,1.0,False,\n"
    staged = spark.createDataFrame([("k", "launches", D1, body)],
                                   "object_key string, table_name string, run_date date, body string")
    got = {r.column_name: r.bad_values for r in load.type_conformance(staged, catalogue).collect()}
    assert got == {"launch_id": 0, "flight_number": 2, "success": 1, "date_utc": 1, "core": 0}
    with pytest.raises(QualityCheckFailed):
        load.check_type_conformance(staged, catalogue)


def test_column_drift_names_both_sides(spark, catalogue):
    # Made-up object whose header lacks 'success' and adds 'extra'.
    body = "launch_id,flight_number,extra,date_utc\nA,1,x,2020-01-01T00:00:00Z\n"
    staged = spark.createDataFrame([("k", "launches", D1, body)],
                                   "object_key string, table_name string, run_date date, body string")
    got = {(r.column_name, r.missing_in) for r in load.column_drift(load.headers(staged), load.catalogue(catalogue)).collect()}
    assert got == {("extra", "warehouse"), ("success", "staged")}
    with pytest.raises(QualityCheckFailed):
        load.check_column_drift(staged, catalogue)


def test_unique_not_null_and_relationships_catch_planted_rows(spark):
    # Made-up warehouse rows: L1 repeated, one null name, a core pointing at a missing launch.
    launches = spark.createDataFrame([("L1", "a", dt.datetime(2020, 1, 1)), ("L1", "a", dt.datetime(2020, 1, 1)),
                                      ("L2", None, dt.datetime(2020, 1, 2))],
                                     "launch_id string, name string, date_utc timestamp_ntz")
    cores = spark.createDataFrame([("C1", "L1"), ("C2", "L9"), ("C3", None)], "core string, launch_id string")
    from launchframe.operators.quality import duplicate_keys, null_counts, orphans
    assert [tuple(r) for r in duplicate_keys(launches, "launch_id").collect()] == [("L1", 2)]
    assert {r.column_name: r.null_count for r in null_counts(launches, ["launch_id", "name", "date_utc"]).collect()} \
        == {"launch_id": 0, "name": 1, "date_utc": 0}
    assert [tuple(r) for r in orphans(cores, launches, "launch_id").collect()] == [("C2", "L9")]
