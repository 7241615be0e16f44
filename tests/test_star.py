"""Keys of the star schema, documents that disagree, and the survival of cores."""

from __future__ import annotations

import pytest

from launchframe.operators.quality import QualityCheckFailed
from launchframe.plans import star
from launchframe.plans.reuse import core_survival
from launchframe.sources.published import read_published
from launchframe.sources.tables import read_table
from tests.compare import duck


def _tables(spark, data_dir):
    return [read_table(spark, f"{data_dir}/odd", t) for t in ("launch_docs", "pads", "rockets")]


def test_bridges_and_dimensions_agree_with_the_facts(spark, data_dir, tmp_path):
    docs, pads, rockets = _tables(spark, data_dir)
    facts = star.publish_star_schema(docs.union(docs), pads, rockets, str(tmp_path)).collect()
    table = lambda name: read_published(spark, str(tmp_path), name)
    assert sum(r.core_count for r in facts) == table("launch_cores").count() == sum(r.launches for r in table("cores").collect())
    assert sum(r.payload_count for r in facts) == table("launch_payloads").count()
    assert {r.launchpad for r in table("sites").collect()} == {r.launchpad for r in facts} - {None}
    aside = {r.id for r in table("set_aside").collect()}
    assert aside | {r.launch_id for r in facts} == {r.id for r in docs.select("id").collect()} - {None}
    assert not aside & {r.launch_id for r in facts}


def test_a_key_described_twice_stops_the_publication(spark, data_dir, tmp_path):
    docs, pads, rockets = _tables(spark, data_dir)
    with pytest.raises(QualityCheckFailed, match="launches.rocket: repeated"):
        star.publish_star_schema(docs, pads, rockets.union(rockets), str(tmp_path))


def test_survival_follows_its_definition(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    uses: dict = {}
    for core, launch, date, landed in duck(root).execute("""
            SELECT core, c.launch_id, min(date_utc), coalesce(bool_or(landing_success), false)
            FROM loaded_cores c JOIN loaded_launches l ON c.launch_id = l.launch_id
            WHERE upcoming = false AND date_utc IS NOT NULL GROUP BY ALL""").fetchall():
        uses.setdefault(core, []).append((date, landed))
    lives = [(len(own), max(own)[1]) for own in uses.values()]
    got = core_survival(read_table(spark, root, "loaded_cores"), read_table(spark, root, "loaded_launches")).orderBy("flights").collect()
    assert [r.flights for r in got] == sorted({flights for flights, _ in lives})
    share = 1.0
    for row in got:
        at_risk, ended = sum(f >= row.flights for f, _ in lives), [landed for f, landed in lives if f == row.flights]
        share *= 1 - ended.count(False) / at_risk
        assert (row.at_risk, row.lost, row.in_service) == (at_risk, ended.count(False), ended.count(True))
        assert row.survival == pytest.approx(share)
