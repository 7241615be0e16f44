"""The repaired warehouse against plain Python over the staged objects, and its laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from launchframe.functions.cells import spark_type
from launchframe.plans.load import catalogue_columns
from launchframe.plans.repair import repair_warehouse, warehouse_repair_job
from launchframe.sources.published import read_published
from launchframe.sources.tables import read_table
from tests.compare import duck, norm
from tests.test_load import TS_RE, catalogue, fits, parse_objects

LOADED = ("launches", "cores")


def _typed(cell, kind):
    if cell is None or spark_type(kind) == "string":
        return cell
    if spark_type(kind) == "boolean":
        return cell.lower() == "true"
    if spark_type(kind) == "bigint":
        return int(cell.split(".")[0])
    parts = TS_RE.match(cell)
    moment = dt.datetime(*(int(parts.group(i)) for i in range(1, 7)), int(((parts.group(7) or ".0")[1:] + "000000")[:6]))
    zone = parts.group(8)
    shift = dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:])) if zone and zone != "Z" else dt.timedelta()
    return moment + shift if zone and zone[0] == "-" else moment - shift


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_launches_match_a_plain_repair(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    kinds, order = catalogue(root)["launches"], [f.name for f in read_table(spark, root, "loaded_launches").schema]
    sound: dict = {}
    for table, run_date, header, records in parse_objects(root).values():
        if table == "launches" and sorted(header) == sorted(kinds):
            for record in records:
                cells = {h: None if v in ("", "\\N") else v for h, v in zip(header, record)}
                if len(record) == len(header) and cells["launch_id"] and all(v is None or fits(v, kinds[h]) for h, v in cells.items()):
                    sound.setdefault(cells["launch_id"], {}).setdefault(run_date, set()).add(tuple(_typed(cells[c], kinds[c]) for c in order))
    want = {(max(runs), *row) for runs in sound.values() for row in runs[max(runs)]}
    want |= {(None, *map(norm, row)) for row in duck(root).execute(f"SELECT {', '.join(f'\"{c}\"' for c in order)} FROM loaded_launches").fetchall() if row[order.index("launch_id")] not in sound}
    got = warehouse_repair_job(spark, root).collect()
    assert Counter(tuple(map(norm, r)) for r in got) == Counter(tuple(map(norm, r)) for r in want)


def _repair(spark, data_dir, loaded, root, **options):
    tables = (read_table(spark, f"{data_dir}/odd", t) for t in ("staged_csv", "warehouse_columns"))
    return repair_warehouse(*tables, loaded, root, **options)


def test_running_again_on_the_result_changes_nothing(spark, data_dir, tmp_path):
    loaded = {t: read_table(spark, f"{data_dir}/odd", f"loaded_{t}") for t in LOADED}
    _repair(spark, data_dir, {t: rows.union(rows) for t, rows in loaded.items()}, f"{tmp_path}/a")
    first = {t: read_published(spark, f"{tmp_path}/a", t) for t in LOADED}
    _repair(spark, data_dir, {t: rows.drop("run_date") for t, rows in first.items()}, f"{tmp_path}/b")
    for table, rows in first.items():
        again = read_published(spark, f"{tmp_path}/b", table)
        assert sorted(map(repr, again.collect())) == sorted(map(repr, rows.collect())) and rows.count()


def test_records_are_set_aside_one_by_one(spark, tmp_path):
    # Made-up objects: the first has four records that cannot be used, the second has a column too many.
    body = 'launch_id,name,flight\nL1,"a,\n""b""",1.0\nL2,b\n,c,2\nL3,d,x\nL4,e,3,4\n'
    staged = spark.createDataFrame([("a", "launches", dt.date(2026, 1, 1), body), ("b", "launches", dt.date(2026, 1, 2), "launch_id,name,flight,more\nL1,z,9,9\n"),
                                    ("c", "launches", dt.date(2026, 1, 3), "flight,launch_id,name\n7,L5,\n")], "object_key string, table_name string, run_date date, body string")
    columns = [("launches", name, k, kind) for k, (name, kind) in enumerate([("launch_id", "character varying(256)"), ("name", "character varying(256)"), ("flight", "integer")])]
    catalogue_rows = spark.createDataFrame(columns, "table_name string, column_name string, ordinal_position long, data_type string")
    assert len(catalogue_columns(catalogue_rows, "launches")) == 3
    loaded = spark.createDataFrame([("L1", "old", 0), ("L4", "kept", 4), ("L4", "kept", 4)], "launch_id string, name string, flight long")
    found = repair_warehouse(staged, catalogue_rows, {"launches": loaded}, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {(dt.date(2026, 1, 1), "L1", 'a,\n"b"', 1), (dt.date(2026, 1, 3), "L5", None, 7), (None, "L4", "kept", 4)}
    rejected = read_published(spark, str(tmp_path), "rejected_launches").collect()
    assert sorted((r.object_key, r.record_no, r.reason) for r in rejected) == [
        ("a", 2, "fields differ from the header"), ("a", 3, "no launch_id"), ("a", 4, "flight is no integer"),
        ("a", 5, "fields differ from the header"), ("b", 1, "columns differ from the warehouse")]
