"""Every nested field of the feed has its column, checked with Python's own JSON reader."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from launchframe.plans.open_fields import exact_column_names, normalize_open_fields
from launchframe.sources.tables import read_table


def _children(doc):
    fairings, links = doc.get("fairings"), doc.get("links")
    if isinstance(fairings, dict) and fairings:
        yield "fairings", fairings
    if isinstance(links, dict):
        yield "links", {f"{k}_{s}": v for k, sub in links.items() for s, v in (sub.items() if isinstance(sub, dict) else [(k, sub)])}
    for core in doc.get("cores") or []:
        if isinstance(core, dict) and core.get("core") is not None:
            yield "cores", core
    for failure in doc.get("failures") or []:
        yield "failures", failure if isinstance(failure, dict) else {}


def _expected(rows):
    sizes, filled = Counter(), Counter()
    for body in {r.delivery_id: r.body for r in rows}.values():
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict) and doc.get("id") is not None:
            for table, fields in _children(doc):
                sizes[table] += 1
                filled.update((table, name) for name in {"launch_id", *(k for k, v in fields.items() if v is not None)})
    return {(table, name, sizes[table], n) for (table, name), n in filled.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_columns_match_a_plain_reading(spark, data_dir, tmp_path, scale):
    feed = read_table(spark, f"{data_dir}/{scale}", "launch_feed")
    report = normalize_open_fields(feed, str(tmp_path))
    assert {tuple(r) for r in report.collect()} == _expected(feed.collect())
    for table in ["fairings", "links", "cores", "failures"]:
        written = spark.read.parquet(f"{tmp_path}/{table}")
        assert {(table, c) for c in written.columns} == {(r.table_name, r.column_name) for r in report.collect() if r.table_name == table}


def test_a_new_field_adds_its_own_column_and_changes_no_other(spark, tmp_path):
    # Made-up deliveries, one of them with fields that no schema knows.
    known = {"id": "a", "fairings": {"reused": True, "ships": ["s1", "s2"]}, "links": {"patch": {"small": "p"}, "webcast": ""}, "cores": [{"core": "B1"}, None, {"core": None}], "failures": [{"time": 1}, 7, None]}
    new = {**known, "fairings": {"Reused": "yes", "reused": None}, "links": {"patch": "flat"}, "cores": [{"core": "B2", "launch_id": "own", "engines": {"count": 9}}]}
    schema = "delivery_id long, body string"
    rows = [(1, json.dumps(known)), (1, json.dumps(known)), (2, '{"id": null, "links": {}}'), (3, "[1]"), (4, json.dumps(known)[:40])]
    before = {tuple(r) for r in normalize_open_fields(spark.createDataFrame(rows, schema), f"{tmp_path}/a").collect()}
    assert before == _expected([type("Row", (), {"delivery_id": i, "body": b}) for i, b in rows])
    after = {tuple(r) for r in normalize_open_fields(spark.createDataFrame([*rows, (5, json.dumps(new))], schema), f"{tmp_path}/b").collect()}
    assert {r[:2] for r in after} - {r[:2] for r in before} == {("fairings", "Reused"), ("links", "patch_patch"), ("cores", "engines")}
    with exact_column_names(spark):
        cores = spark.read.parquet(f"{tmp_path}/b/cores").where("core = 'B2'").first()
        fairings = spark.read.parquet(f"{tmp_path}/b/fairings").where("Reused = 'yes'").first()
    assert (cores.launch_id, json.loads(cores.engines)) == ("a", {"count": 9})
    assert fairings.reused is None


def test_empty_feed(spark, tmp_path):
    assert normalize_open_fields(spark.createDataFrame([], "delivery_id long, body string"), str(tmp_path)).count() == 0
    assert spark.read.parquet(f"{tmp_path}/links").columns == ["launch_id"]
