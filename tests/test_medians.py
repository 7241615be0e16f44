"""Medians of groups of any size, and launches flown before their announced date."""

from __future__ import annotations

import datetime as dt
import json
import random
from statistics import median

from launchframe.operators.sequences import exact_median
from launchframe.plans.feed import schedule_slip_by_site


def test_median_with_one_dominant_group(spark):
    rng = random.Random(6)
    values = {("busy", 1): [rng.randrange(-50, 50) for _ in range(5001)], ("busy", 2): [7], ("calm", 1): [1, 2], ("calm", 2): [3, 3, 9, 10]}
    rows = [(*group, v, "x") for group, own in values.items() for v in own] + [("busy", 1, None, "x"), ("empty", 1, None, "x")]
    rng.shuffle(rows)
    found = exact_median(spark.createDataFrame(rows, "site string, year long, gap long, label string"), ["site", "year"], "gap", "middle")
    assert {(r.site, r.year): r.middle for r in found.collect()} == {group: median(own) for group, own in values.items()}


def test_launches_flown_early_have_a_negative_slip(spark):
    def version(delivery, day, **doc):
        return delivery, dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc), json.dumps(doc)

    # Made-up deliveries: "early" is announced twice and flies a day and a half before the first date.
    rows = [version(1, 1, id="early", upcoming=True, date_utc="2026-03-10T12:00:00Z", launchpad="p"),
            version(2, 2, id="early", upcoming=True, date_utc="2026-03-01T00:00:00Z", launchpad="p"),
            version(3, 3, id="early", upcoming=False, date_utc="2026-03-09T00:00:00Z", launchpad="p"),
            version(4, 1, id="late", upcoming=True, date_utc="2026-03-10T00:00:00Z", launchpad="q"),
            version(5, 4, id="late", upcoming=False, date_utc="2026-03-14T02:00:00+02:00", launchpad="p"),
            version(6, 5, id="never flown", upcoming=True, date_utc="2026-03-10T00:00:00Z", launchpad="p"),
            version(7, 5, id="never announced", upcoming=False, date_utc="2026-03-10T00:00:00Z", launchpad="p")]
    feed = spark.createDataFrame(rows * 2, "delivery_id long, fetched_at timestamp, body string")
    found = schedule_slip_by_site(feed, spark.createDataFrame([("p", "Pad")], "pad_id string, name string")).collect()
    assert [tuple(r) for r in found] == [("p", "Pad", 2, 1, (4 - 1.5) / 2)]
