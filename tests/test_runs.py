"""Each daily run against the warehouse, and the types of its columns, by plain Python over the same objects."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from launchframe.operators.quality import QualityCheckFailed
from launchframe.plans import runs
from launchframe.plans.load import scan_csv_typed
from tests.compare import duck
from tests.test_load import fits, parse_objects

STAGED = "object_key string, table_name string, run_date date, body string"
DAY, NEXT = dt.date(2026, 12, 1), dt.date(2026, 12, 2)


def _records(root):
    """Run, table, and a record's cells by header name; empty text and ``\\N`` are null."""
    for table, run_date, header, records in parse_objects(root).values():
        for record in records:
            yield run_date, table, {h: None if v in ("", "\\N") else v for h, v in zip(header, record)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_plain_counts(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    staged, loaded = Counter(), {t: Counter(map(tuple, duck(root).execute(f"SELECT {', '.join(keys)} FROM loaded_{t}").fetchall())) for t, keys in runs.ROW_KEYS.items()}
    for run_date, table, cells in _records(root):
        staged[run_date, table, tuple(cells.get(c) for c in runs.ROW_KEYS[table])] += 1
    want = {(run_date, table): [0, 0, 0] for table, run_date, _, _ in parse_objects(root).values()}
    for (run_date, table, key), n in staged.items():
        there = 0 if None in key else loaded[table][key]
        for k, extra in enumerate([n, max(n - there, 0), max(there - n, 0)]):
            want[run_date, table][k] += extra
    got = runs.load_audit_by_run_job(spark, root).collect()
    assert {(r.run_date, r.table_name): [r.staged_rows, r.missing_rows, r.surplus_rows] for r in got} == want
    assert all(r.passed == (r.missing_rows == r.surplus_rows == 0) for r in got) and len(got) == len(want)


def test_missing_and_repeated_runs_do_not_cancel_out(spark, tmp_path):
    # Made-up runs: the first was loaded twice, the second never, the third staged no records.
    rows = [("a", "cores", DAY, 'launch_id,core\nL1,"B,1"\nL2,B2\n'), ("b", "cores", NEXT, "core,launch_id\nB3,L3\n\\N,L4\n"), ("c", "launches", NEXT, "launch_id\n")]
    loaded = {"cores": spark.createDataFrame([("B,1", "L1"), ("B2", "L2")] * 2 + [(None, "L4")], "core string, launch_id string"),
              "launches": spark.createDataFrame([], "launch_id string")}
    staged = spark.createDataFrame(rows, STAGED)
    got = {tuple(r) for r in runs.load_audit_by_run(staged, loaded).collect()}
    assert got == {(DAY, "cores", 2, 0, 2, False), (NEXT, "cores", 2, 2, 0, False), (NEXT, "launches", 0, 0, 0, True)}
    with pytest.raises(QualityCheckFailed, match="2 failing"):
        runs.check_load_by_run(staged, loaded, f"{tmp_path}/report")
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/report").collect()} == got
    assert runs.check_load_by_run(staged.where("object_key = 'c'"), loaded, f"{tmp_path}/other").count() == 1


def _double(cell):
    return bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", cell))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_types_match_a_cell_by_cell_check(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    found = {(run_date, table, name): [] for table, run_date, header, _ in parse_objects(root).values() for name in header}
    for run_date, table, cells in _records(root):
        for name, cell in cells.items():
            found[run_date, table, name] += [cell] if cell is not None else []
    want = set()
    for column, cells in found.items():
        fitting = [t for t in runs.TYPES if cells and all(_double(c) if t.startswith("double") else fits(c, t) for c in cells)]
        want.add((*column, [*fitting, "character varying"][0], len(cells), max((len(c.encode()) for c in cells), default=None)))
    assert {tuple(r) for r in runs.staged_types_by_run_job(spark, root).collect()} == want


def test_mixed_columns_widen_and_times_may_have_other_formats(spark):
    body = 'i,b,d,t,n,s,m\n1,9999999999,1,01.02.2026 10:00,,\\N,TRUE\n-2.0,3,+2.50,2026-02-01T10:00:00Z,,"a\nb",1\n'
    staged = spark.createDataFrame([("a", "launches", DAY, body), ("b", "launches", NEXT, "t\n01.02.2026 10:00\n")], STAGED)
    names = {r.column_name: r.data_type for r in runs.staged_types_by_run(staged, ["dd.MM.yyyy HH:mm"]).where("run_date = '2026-12-01'").collect()}
    assert names == {"i": "integer", "b": "bigint", "d": "double precision", "t": "timestamp without time zone", "n": "character varying", "s": "character varying", "m": "character varying"}
    assert {r.data_type for r in runs.staged_types_by_run(staged).where("column_name = 't'").collect()} == {"character varying"}
    columns = spark.createDataFrame([("launches", "t", 1, "timestamp without time zone")], "table_name string, column_name string, ordinal_position long, data_type string")
    later = staged.where("object_key = 'b'")
    assert [r.t for r in scan_csv_typed(later, columns, time_formats=["dd.MM.yyyy HH:mm"]).collect()] == [dt.datetime(2026, 2, 1, 10)]
    assert scan_csv_typed(later, columns).count() == 0


def test_no_staged_objects(spark):
    empty = spark.createDataFrame([], STAGED)
    assert runs.staged_types_by_run(empty).count() == 0
    assert runs.load_audit_by_run(empty, {"launches": spark.createDataFrame([], "launch_id string")}).count() == 0
