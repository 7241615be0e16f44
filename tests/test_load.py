"""Staged CSV parsing, load checks and the validated load, against brute force in plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pytest

from launchframe.functions.columns import parse_utc_instant
from launchframe.operators.quality import QualityCheckFailed
from launchframe.plans import load
from tests.compare import duck

INT_RE = re.compile(r"^[+-]?\d+(\.0+)?$")
TS_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def parse_objects(root):
    """Every staged object parsed with the csv module: key -> (table, run_date, header, records)."""
    out = {}
    for key, table, run_date, body in duck(root).execute(
            "SELECT object_key, table_name, run_date, body FROM staged_csv").fetchall():
        rows = [r for r in csv.reader(io.StringIO(body)) if r]
        out[key] = (table, run_date, rows[0], rows[1:])
    return out


def catalogue(root):
    cat = {}
    for t, c, dtype in duck(root).execute(
            "SELECT DISTINCT table_name, column_name, data_type FROM warehouse_columns").fetchall():
        cat.setdefault(t, {})[c] = dtype
    return cat


def fits(cell, dtype):
    if dtype.startswith("character varying"):
        return len(cell.encode()) <= int(dtype[dtype.index("(") + 1:-1])
    if dtype in ("integer", "bigint"):
        if not INT_RE.match(cell):
            return False
        n = int(cell.split(".")[0])
        bits = 31 if dtype == "integer" else 63
        return -(2 ** bits) <= n < 2 ** bits
    if dtype == "boolean":
        return cell.lower() in ("true", "false")
    if dtype.startswith("timestamp"):
        m = TS_RE.match(cell)
        if not m:
            return False
        try:
            dt.datetime(*[int(m.group(i)) for i in range(1, 7)])
        except ValueError:
            return False
        return True
    return True


def bad_cells(objects, cat):
    bad = {}
    for key, (table, _, header, records) in objects.items():
        for rec in records:
            for name, cell in zip(header, rec):
                dtype = cat.get(table, {}).get(name)
                if dtype is None or cell in ("", "\\N"):
                    continue
                if not fits(cell, dtype):
                    bad[(key, table, name)] = bad.get((key, table, name), 0) + 1
    return bad


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_row_counts_count_records_not_lines(spark, root):
    objects = parse_objects(root)
    want = {}
    for table, _, _, records in objects.values():
        want[table] = want.get(table, 0) + len(records)
    got = {r.table_name: r for r in load.dq_row_counts_job(spark, root).collect()}
    loaded = dict(duck(root).execute(
        "SELECT 'launches', count(*) FROM loaded_launches UNION ALL SELECT 'cores', count(*) FROM loaded_cores").fetchall())
    for table in ("launches", "cores"):
        assert got[table].staged_rows == want.get(table, 0)
        assert got[table].loaded_rows == loaded[table]
        assert got[table].passed == (want.get(table, 0) == loaded[table])


def test_type_conformance_matches_brute_force(spark, root):
    cat = catalogue(root)
    bad = bad_cells(parse_objects(root), cat)
    want = {}
    for (_, table, name), n in bad.items():
        want[(table, name)] = want.get((table, name), 0) + n
    got = {(r.table_name, r.column_name): r.bad_values for r in load.dq_type_conformance_job(spark, root).collect()}
    assert set(got) == {(t, c) for t in cat for c in cat[t]}
    for k, v in got.items():
        assert v == want.get(k, 0), k


def test_column_drift_matches_set_differences(spark, root):
    cat = catalogue(root)
    want = set()
    for key, (table, _, header, _) in parse_objects(root).items():
        expected = set(cat.get(table, {}))
        want |= {(key, table, c, "warehouse") for c in set(header) - expected}
        want |= {(key, table, c, "staged") for c in expected - set(header)}
    got = {tuple(r) for r in load.dq_column_drift_job(spark, root).collect()}
    assert got == want


def test_typed_scan_and_load_take_only_valid_objects(spark, root):
    cat = catalogue(root)
    objects = parse_objects(root)
    bad = bad_cells(objects, cat)
    valid = {key: set(h) == set(cat[t]) and not any(k[0] == key for k in bad)
             for key, (t, _, h, _) in objects.items()}
    typed = load.scan_csv_typed_job(spark, root)
    assert typed.count() == sum(len(r) for k, (t, _, _, r) in objects.items() if t == "launches" and valid[k])
    runs = {}
    for key, (t, run, _, records) in objects.items():
        ok, staged = runs.get(run, (True, {}))
        staged[t] = staged.get(t, 0) + len(records)
        runs[run] = (ok and valid[key], staged)
    want = {(run, t, n, n if ok else 0) for run, (ok, staged) in runs.items() for t, n in staged.items()}
    got = {tuple(r) for r in load.load_append_job(spark, root).collect()}
    assert got == want


def test_quoted_newlines_and_padding_survive(spark):
    # Made-up staged object: one launches record whose name holds a comma, quotes, a line break
    # and outer spaces, followed by a blank line.
    body = 'launch_id,name\nL1," a, ""b""\nc "\nL2,\\N\n\n'
    staged = spark.createDataFrame([("k", "launches", dt.date(2026, 1, 1), body)],
                                   "object_key string, table_name string, run_date date, body string")
    from launchframe.sources.staged import cells
    rows = sorted((r.fields[0], r.fields[1]) for r in cells(staged).collect())
    assert rows == [("L1", ' a, "b"\nc '), ("L2", None)]


def test_report_gate_fails_on_seeded_defects(spark, root):
    report = {(r.check, r.table_name, r.column_name): r for r in load.dq_report_job(spark, root).collect()}
    assert len(report) == 9
    assert all(r.passed == (r.failures == 0) for r in report.values())
    with pytest.raises(QualityCheckFailed):
        load.check_load(load._staged(spark, root), load._catalogue(spark, root),
                        spark.read.parquet(f"{root}/loaded_launches.parquet"),
                        spark.read.parquet(f"{root}/loaded_cores.parquet"))


def test_code_for_wide_tables_stays_small_enough_to_compile(spark, tmp_path):
    # The JVM interprets methods of more than 8000 bytes of bytecode instead of compiling them. The size is
    # negative where the code is too large even to be loaded.
    kinds = ["timestamp without time zone", "bigint", "boolean", "double precision", "character varying(9)"]
    columns = [(f"c{i}", kinds[i % 5]) for i in range(30)]
    values = ["2020-01-01T00:30:00.5+05:30", "12.0", "True", "1.5", "text"]
    row = ("a", dt.date(2026, 1, 1), [name for name, _ in columns][::-1], [values[i % 5] for i in range(30)][::-1])
    # Two made-up records that span a table: the second lacks the first column.
    cells = spark.createDataFrame([row, (*row[:2], row[2][:-1], row[3][:-1])], "object_key string, run_date date, header array<string>, fields array<string>")
    cells.coalesce(1).write.parquet(f"{tmp_path}/cells")
    typed = load.typed_rows(spark.read.parquet(f"{tmp_path}/cells"), columns)
    stages = typed._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and all(0 < size < 8000 for size in sizes), sizes
    want = [dt.datetime(2019, 12, 31, 19, 0, 0, 500000), 12, True, 1.5, "text"] * 6
    assert [list(r)[2:] for r in typed.collect()] == [want, [None, *want[1:]]]


def test_offsets_are_applied_to_the_minute(spark):
    texts = {"2020-01-01T18:00:00-05:00": "2020-01-01 23:00:00", "2020-01-01T18:00:00.25+05:30": "2020-01-01 12:30:00.25", "2020-01-01 18:00:00-00:30": "2020-01-01 18:30:00",
             "2020-01-01T18:00:00Z": "2020-01-01 18:00:00", "2020-01-01T18:00:00": "2020-01-01 18:00:00", "2020-01-01T18:00:00.123456789": "2020-01-01 18:00:00.123456",
             "2020-01-01T18:00:00+19:00": None, "2020-02-30T18:00:00Z": None, "2020-01-01T18:00:00+05:00\n": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_utc_instant("t").cast("string")).collect()
    assert dict(map(tuple, rows)) == texts
