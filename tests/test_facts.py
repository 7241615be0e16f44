"""Published core uses: repeated loads, quarantine with reasons, and a failed check that changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from launchframe.operators.quality import QualityCheckFailed
from launchframe.plans import facts
from launchframe.schemas import WAREHOUSE_CORES_DDL, WAREHOUSE_LAUNCHES_DDL
from launchframe.sources.published import publish, read_published
from launchframe.sources.tables import read_table

DATE = dt.datetime(2026, 1, 2)


def _tables(spark, root):
    return [read_table(spark, root, t) for t in ("loaded_launches", "loaded_cores", "rockets", "pads")]


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_a_run_loaded_again_changes_nothing_and_no_row_is_lost(spark, data_dir, tmp_path):
    launches, cores, rockets, pads = _tables(spark, f"{data_dir}/odd")
    once = _rows(facts.publish_core_uses(launches, cores, rockets, pads, f"{tmp_path}/a"))
    again = facts.publish_core_uses(launches.union(launches), cores.union(cores), rockets, pads, f"{tmp_path}/a")
    assert _rows(again) == once and once
    rejected = read_published(spark, f"{tmp_path}/a", "rejected_cores")
    assert rejected.where("reason is null").count() == 0
    assert len(once) + rejected.count() == cores.distinct().count()


def _made_up(spark):
    def launch(launch_id, name, date, rocket="r"):
        return [launch_id, name, date, *[None] * 4, rocket, True, "p", *[None] * 8]

    rows = [launch("a", "A", DATE), launch("a", "A", DATE), launch("b", None, DATE), launch("c", "C", None), launch("d", "D", DATE), launch("d", "D2", DATE), launch(None, "N", DATE), launch("e", "", DATE, None)]
    cores = [[core, 1, *[None] * 7, launch_id] for core, launch_id in [("B1", "a"), ("B1", "a"), ("B2", "b"), ("B3", "c"), ("B4", "d"), ("B5", "x"), ("B6", None), ("B7", "e")]]
    return (spark.createDataFrame(rows, WAREHOUSE_LAUNCHES_DDL), spark.createDataFrame(cores, WAREHOUSE_CORES_DDL),
            spark.createDataFrame([("r", "Rocket")], "rocket_id string, name string"), spark.createDataFrame([("p", "Pad")], "pad_id string, name string"))


def test_rejected_rows_have_their_reason(spark):
    found = facts.core_use_facts(*_made_up(spark))
    assert {(r.core, r.launch_name, r.rocket_name, r.site_name) for r in found["core_uses"].collect()} == {("B1", "A", "Rocket", "Pad"), ("B7", "", None, "Pad")}
    assert sorted((r.launch_id or "", r.reason) for r in found["rejected_launches"].collect()) == [
        ("", "launch without an id"), ("b", "launch without a name"), ("c", "launch without a date"), ("d", "differing rows for one launch"), ("d", "differing rows for one launch")]
    assert {r.core: r.reason for r in found["rejected_cores"].collect()} == {
        **dict.fromkeys(["B2", "B3", "B4"], "core of a rejected launch"), **dict.fromkeys(["B5", "B6"], "core without a launch")}


def test_the_earlier_table_stays_when_a_check_fails(spark, tmp_path):
    launches, cores, rockets, pads = _made_up(spark)
    before = _rows(facts.publish_core_uses(launches, cores, rockets, pads, str(tmp_path)))
    twice_named = rockets.union(spark.createDataFrame([("r", "Other name")], rockets.schema))  # would double the uses
    with pytest.raises(QualityCheckFailed, match="unique launch"):
        facts.publish_core_uses(launches, cores, twice_named, pads, str(tmp_path))
    assert _rows(read_published(spark, str(tmp_path), "core_uses")) == before


def test_tables_are_published_together(spark, tmp_path):
    first = publish({"a": spark.range(1), "b": spark.range(2)}, str(tmp_path), lambda written: None)
    assert {name: t.count() for name, t in first.items()} == {"a": 1, "b": 2}

    def refuse(written):
        assert written["b"].count() == 4
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        publish({"a": spark.range(3), "b": spark.range(4)}, str(tmp_path), refuse)
    assert [read_published(spark, str(tmp_path), t).count() for t in "ab"] == [1, 2]
