"""The combined analysis report holds exactly the results of the individual analyses."""

from __future__ import annotations

import pytest

from launchframe.plans import analysis


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_sections_match_the_analyses(spark, data_dir, scale):
    docs = spark.read.parquet(f"{data_dir}/{scale}/launch_docs.parquet")
    report = {}
    for r in analysis.analysis_report(docs).collect():
        report.setdefault(r.section, []).append((r.rank, r.item, r.value))
    for sec in report.values():
        sec.sort()
    assert [(i, v) for _, i, v in report["launches_per_year"]] == \
        [(str(r.launch_year), float(r.launch_count)) for r in analysis.launches_per_year(docs).collect()]
    assert [(i, v) for _, i, v in report["launches_per_month"]] == \
        [(r.label, float(r.launch_count)) for r in analysis.busiest_months(docs).collect()]
    assert [(i, v) for _, i, v in report["top_reused_cores"]] == \
        [(r.core_id, float(r.counts)) for r in analysis.top_reused_cores(docs).collect()]
    assert [v for _, _, v in report["quickest_turnarounds"]] == \
        [float(r.date_diff) for r in analysis.quickest_turnarounds(docs).collect()]
    assert report["mean_turnaround"][0][2] == pytest.approx(analysis.mean_turnaround(docs).first().avg_days)
    assert [(i, v) for _, i, v in report["launchpad_success_rate"]] == \
        [(r.launchpad, r.rate) for r in analysis.launchpad_success_rate(docs).collect()]
