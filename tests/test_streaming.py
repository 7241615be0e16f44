"""Stream jobs on a small made-up feed with late, redelivered and out-of-order versions."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from launchframe.streaming import feed as stream

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _body(launch_id, success, date_utc="2024-03-20T10:00:00.000Z"):
    return json.dumps({"id": launch_id, "success": success, "upcoming": success is None, "date_utc": date_utc,
                       "cores": [{"core": "C1", "flight": 1}, {"core": None}]})


# Made-up deliveries, landed as four files in arrival order:
# (delivery_id, fetched_at, received_at, source, body)
FILES = [
    [(1, T0, T0, "api-v5", _body("L", None)),
     (2, T0, T0, "api-v5", _body("M", None)),
     (1, T0, T0, "api-v5", _body("L", None))],
    [(3, T0 + 4 * DAY, T0 + 4 * DAY, "api-v5", _body("L", True)),
     (4, T0 + 19 * DAY, T0 + 19 * DAY, "api-v4", _body("M", False)),
     (9, T0 + 19 * DAY, T0 + 19 * DAY, "api-v4", "{\"id\": \"broken\"")],
    [(5, T0 + 2 * DAY, T0 + 11 * DAY, "backfill", _body("L", True)),
     (6, T0 + 7 * DAY, T0 + 16 * DAY, "backfill", _body("M", None))],
    [(2, T0, T0, "api-v5", _body("M", None))],
]


@pytest.fixture()
def landed(spark):
    folder = tempfile.mkdtemp(prefix="launchframe-feed-")
    landing = os.path.join(folder, "landing")
    for rows in FILES:
        spark.createDataFrame(rows, stream.FEED_DDL).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.05)
    return folder, landing


def test_late_delivery_updates_its_day_and_copies_count_once(spark, landed):
    folder, landing = landed
    stream.stream_deliveries_per_day(stream.feed_stream(spark, landing, 1), f"{folder}/out", f"{folder}/ck")
    got = {(r.fetch_day, r.source): r.deliveries
           for r in stream.read_daily_counts(spark, f"{folder}/out").collect()}
    assert got == {(T0.date(), "api-v5"): 2, ((T0 + 4 * DAY).date(), "api-v5"): 1,
                   ((T0 + 19 * DAY).date(), "api-v4"): 2, ((T0 + 2 * DAY).date(), "backfill"): 1,
                   ((T0 + 7 * DAY).date(), "backfill"): 1}


def test_normalize_lands_versions_cores_and_quarantine(spark, landed):
    folder, landing = landed
    stream.stream_normalize(stream.feed_stream(spark, landing, 1), f"{folder}/out", f"{folder}/ck")
    launches = {r.delivery_id: r.core_count for r in stream.read_landed(spark, f"{folder}/out", "launches").collect()}
    assert launches == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}
    cores = stream.read_landed(spark, f"{folder}/out", "cores").collect()
    assert sorted((r.delivery_id, r.core_index, r.core) for r in cores) == [(d, 0, "C1") for d in range(1, 7)]
    quarantined = [(r.delivery_id, r.reason) for r in stream.read_landed(spark, f"{folder}/out", "quarantine").collect()]
    assert quarantined == [(9, "malformed")]


def _counted(spark, source):
    """The stream with a counter of the rows that were read from it."""
    count = spark.sparkContext.accumulator(0)

    def read(delivery_id):
        count.add(1)
        return delivery_id
    return source.withColumn("delivery_id", F.udf(read, "bigint")("delivery_id")), count


@pytest.mark.parametrize("job", [stream.stream_normalize, stream.stream_versions])
def test_each_landed_row_is_read_once(spark, landed, job):
    folder, landing = landed
    source, rows = _counted(spark, stream.feed_stream(spark, landing, 1))
    job(source, f"{folder}/out", f"{folder}/ck")
    assert rows.value == sum(len(f) for f in FILES)


def test_kept_deliveries_are_found_once(spark, tmp_path):
    batch, rows = _counted(spark, spark.createDataFrame(FILES[0], stream.FEED_DDL))
    new = stream.new_deliveries(batch, str(tmp_path), 0, keep=True)
    landed_ids = spark.read.parquet(f"{tmp_path}/seen").collect()
    assert sorted(r.delivery_id for r in new.collect()) == sorted(r.delivery_id for r in landed_ids) == [1, 2]
    assert rows.value == len(FILES[0])
    new.unpersist()


# Made-up deliveries without text, id or times, some of them repeated; an id without a fetch time lands with each batch.
ODD = [(20, T0, T0, "api-v5", None), (21, T0, None, None, ""), (22, T0, T0, "api-v5", "{}"), (23, T0, T0, "api-v5", "{\"id\": null, \"name\": \"x\"}"),
       (24, T0, T0, "api-v5", "{\"id\": \"N\", \"cores\": null}"), (25, None, T0, "api-v5", _body("O", None)),
       (None, T0, T0, "api-v5", _body("P", None)), (None, T0, T0, "api-v5", _body("P", None))]


@pytest.fixture()
def landed_odd(spark, landed):
    for rows in (ODD + ODD, ODD):
        spark.createDataFrame(rows, stream.FEED_DDL).coalesce(1).write.mode("append").parquet(landed[1])
        time.sleep(0.05)
    return landed


def test_sessions_keep_odd_deliveries(spark, landed_odd):
    folder, landing = landed_odd
    stream.stream_versions(stream.feed_stream(spark, landing, 1), f"{folder}/out", f"{folder}/ck")
    sessions = stream.read_revision_sessions(spark, f"{folder}/out").where("launch_id not in ('L', 'M')").collect()
    assert sorted(((r.launch_id, r.session_start, r.session_end, r.versions) for r in sessions), key=repr) == [
        ("N", T0, T0, 1), ("O", None, None, 1), ("O", None, None, 1), ("P", T0, T0, 0)]


def test_normalize_keeps_odd_deliveries(spark, landed_odd):
    folder, landing = landed_odd
    stream.stream_normalize(stream.feed_stream(spark, landing, 1), f"{folder}/out", f"{folder}/ck")
    launches = stream.read_landed(spark, f"{folder}/out", "launches").where("launch_id in ('N', 'O', 'P')").collect()
    assert sorted((r.launch_id, r.delivery_id, r.core_count) for r in launches) == [("N", 24, 0), ("O", 25, 1), ("O", 25, 1), ("P", None, 1), ("P", None, 1)]
    quarantined = stream.read_landed(spark, f"{folder}/out", "quarantine").where("delivery_id >= 20").collect()
    assert sorted((r.delivery_id, r.received_at, r.reason, r.body) for r in quarantined) == [
        (20, T0, "malformed", None), (21, None, "malformed", ""), (22, T0, "missing_id", "{}"), (23, T0, "missing_id", ODD[3][4])]


def test_late_version_revises_the_change_log(spark, landed):
    folder, landing = landed
    stream.stream_versions(stream.feed_stream(spark, landing, 1), f"{folder}/out", f"{folder}/ck")
    got = sorted((r.launch_id, r.delivery_id, r.old_success, r.new_success)
                 for r in stream.read_change_log(spark, f"{folder}/out").collect())
    # L: 1 (null) -> 5 (true, landed late) -> 3 (true): only 5 is a change once 5 has landed.
    # M: 2 (null) -> 6 (null) -> 4 (false).
    assert got == [("L", 5, None, True), ("M", 4, None, False)]


def test_late_version_merges_into_its_session(spark, landed):
    folder, landing = landed
    stream.stream_versions(stream.feed_stream(spark, landing, 1), f"{folder}/out", f"{folder}/ck")
    got = sorted((r.launch_id, r.session_start, r.session_end, r.versions)
                 for r in stream.read_revision_sessions(spark, f"{folder}/out").collect())
    # M's late version at day 7 is exactly 7 days after day 0, so it joins the first session.
    assert got == [("L", T0, T0 + 4 * DAY, 3), ("M", T0, T0 + 7 * DAY, 2), ("M", T0 + 19 * DAY, T0 + 19 * DAY, 1)]


def test_latest_version_is_not_replaced_by_an_older_late_one(spark, landed):
    folder, landing = landed
    stream.stream_latest_launches(stream.feed_stream(spark, landing, 1), f"{folder}/out", f"{folder}/ck")
    got = {r.launch_id: r.delivery_id for r in stream.read_latest_launches(spark, f"{folder}/out").collect()}
    assert got == {"L": 3, "M": 4}


def test_compaction_keeps_the_same_latest_versions(spark, landed):
    folder, landing = landed
    stream.stream_latest_launches(stream.feed_stream(spark, landing, 1), f"{folder}/out", f"{folder}/ck",
                                  compact_every=2)
    assert os.path.isdir(f"{folder}/out/compacted/upto=1") and os.path.isdir(f"{folder}/out/compacted/upto=3")
    got = {r.launch_id: r.delivery_id for r in stream.read_latest_launches(spark, f"{folder}/out").collect()}
    assert got == {"L": 3, "M": 4}


def test_deliveries_are_landed_once_however_late(spark, landed):
    folder, landing = landed
    # Made-up deliveries landing 60 days after their fetch, a batch after all newer ones, then again as copies.
    late = [(7, T0 - 41 * DAY, T0 + 19 * DAY, "backfill", _body("L", None)), (8, T0 - 41 * DAY, T0 + 19 * DAY, "backfill", "[]")]
    for rows in ([FILES[1][1]], late, late + [FILES[0][0]]):
        spark.createDataFrame(rows, stream.FEED_DDL).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.05)
    stream.stream_normalize(stream.feed_stream(spark, landing, 1), f"{folder}/out", f"{folder}/ck")
    ids = lambda table: sorted(r.delivery_id for r in stream.read_landed(spark, f"{folder}/out", table).collect())
    assert ids("launches") == [1, 2, 3, 4, 5, 6, 7]
    assert ids("quarantine") == [8, 9]


def test_dedup_lands_each_delivery_once(spark, landed):
    folder, landing = landed
    stream.stream_dedup(stream.feed_stream(spark, landing, 2), f"{folder}/out", f"{folder}/ck")
    got = sorted(r.delivery_id for r in stream.read_landed(spark, f"{folder}/out", "deliveries").collect())
    assert got == [1, 2, 3, 4, 5, 6, 9]


def test_core_uses_are_replaced_launch_by_launch(spark, landed):
    folder, landing = landed
    # Made-up warehouse rows: L is in the feed, X is not and stands there twice.
    own = spark.createDataFrame([("old", 1, "L"), ("C2", 5, "X"), ("C2", 5, "X")], "core string, flight long, launch_id string")
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in [("gridfins", "boolean"), ("legs", "boolean"), ("reused", "boolean"), ("landing_attempt", "boolean"),
                                                                     ("landing_success", "boolean"), ("landing_type", "string"), ("landpad", "string")]]
    stream.stream_latest_launches(stream.feed_stream(spark, landing, 1), f"{folder}/out", f"{folder}/ck", compact_every=2)
    found = stream.read_core_uses(spark, f"{folder}/out", own.select("*", *missing)).collect()
    assert sorted((r.core, r.flight, r.launch_id) for r in found) == [("C1", 1, "L"), ("C1", 1, "M"), ("C2", 5, "X"), ("C2", 5, "X")]
