"""Text cells against warehouse column types: edge values of every rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from launchframe.functions.cells import fits_type, typed_cell

CASES = [
    ("integer", "2147483647", True), ("integer", "2147483648", False), ("integer", "-2147483648", True),
    ("integer", "+12", True), ("integer", "12.0", True), ("integer", "12.000", True), ("integer", "1.5", False),
    ("integer", " 12", False), ("integer", "abc", False), ("integer", "12.", False),
    ("bigint", "9223372036854775807", True), ("bigint", "9223372036854775808", False),
    ("boolean", "True", True), ("boolean", "FALSE", True), ("boolean", "yes", False), ("boolean", "1", False),
    ("character varying(3)", "abc", True), ("character varying(3)", "abcd", False),
    ("character varying(3)", "éa", True), ("character varying(3)", "éé", False),
    ("timestamp without time zone", "2020-01-01T23:00:00", True),
    ("timestamp without time zone", "2020-01-01 23:00:00.5+05:30", True),
    ("timestamp without time zone", "2020-02-30T00:00:00Z", False),
    ("timestamp without time zone", "2020-01-01", False),
]


def test_fits_type_edges(spark):
    df = spark.createDataFrame(CASES, "dtype string, cell string, want boolean")
    got = [(r.dtype, r.cell, r.fits) for r in df.select("dtype", "cell", fits_type(F.col("cell"), F.col("dtype"))
                                                        .alias("fits")).collect()]
    assert got == [(d, c, w) for d, c, w in CASES]


def test_typed_cells(spark):
    df = spark.createDataFrame([("12.0", "tRUE", "2020-01-01T18:00:00-05:00", " padded ")], "i string, b string, t string, s string")
    row = df.select(typed_cell(F.col("i"), "integer").alias("i"), typed_cell(F.col("b"), "boolean").alias("b"),
                    typed_cell(F.col("t"), "timestamp without time zone").alias("t"),
                    typed_cell(F.col("s"), "character varying(10)").alias("s")).first()
    assert tuple(row) == (12, True, dt.datetime(2020, 1, 1, 23, 0), " padded ")
