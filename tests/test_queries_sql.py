"""Every query with an expected-result SQL statement matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from launchframe.plans import analysis, facts, feed, load, reports, reuse, star, tables
from launchframe.sources.tables import scan_table
from tests.compare import assert_same, duck, spark_rows, sql_rows

# (job, expected-result SQL, whether row order is part of the answer)
CASES = {
    "launches_table": (tables.launches_table_job, tables.LAUNCHES_TABLE_SQL, False),
    "details_table": (tables.details_table_job, tables.DETAILS_TABLE_SQL, False),
    "cores_table": (tables.cores_table_job, tables.CORES_TABLE_SQL, False),
    "fairings_table": (tables.fairings_table_job, tables.FAIRINGS_TABLE_SQL, False),
    "links_table": (tables.links_table_job, tables.LINKS_TABLE_SQL, False),
    "failures_table": (tables.failures_table_job, tables.FAILURES_TABLE_SQL, False),
    "payloads_table": (tables.payloads_table_job, tables.PAYLOADS_TABLE_SQL, False),
    "cores_outer": (tables.cores_outer_job, tables.CORES_OUTER_SQL, False),
    "drop_null_keys": (tables.drop_null_keys_job, tables.DROP_NULL_KEYS_SQL, False),
    "normalize_all": (tables.normalize_all_job, tables.NORMALIZE_ALL_SQL, False),
    "flatten_structs": (tables.flatten_documents_job, tables.FLATTEN_STRUCTS_SQL, False),
    "parse_timestamp": (analysis.parse_timestamp_job, analysis.PARSE_TIMESTAMP_SQL, False),
    "date_parts": (analysis.date_parts_job, analysis.DATE_PARTS_SQL, False),
    "success_label": (analysis.success_label_job, analysis.SUCCESS_LABEL_SQL, False),
    "array_to_text": (analysis.array_to_text_job, analysis.ARRAY_TO_TEXT_SQL, False),
    "launches_per_year": (analysis.launches_per_year_job, analysis.LAUNCHES_PER_YEAR_SQL, True),
    "launches_per_month": (analysis.launches_per_month_job, analysis.LAUNCHES_PER_MONTH_SQL, False),
    "year_month_label": (analysis.year_month_label_job, analysis.YEAR_MONTH_LABEL_SQL, False),
    "busiest_months": (analysis.busiest_months_job, analysis.BUSIEST_MONTHS_SQL, True),
    "launchpad_counts": (analysis.launchpad_counts_job, analysis.LAUNCHPAD_COUNTS_SQL, False),
    "launchpad_success_rate": (analysis.launchpad_success_rate_job, analysis.LAUNCHPAD_SUCCESS_RATE_SQL, True),
    "join_left_fill": (analysis.join_left_fill_job, analysis.JOIN_LEFT_FILL_SQL, False),
    "filter_compare": (analysis.filter_compare_job, analysis.FILTER_COMPARE_SQL, False),
    "join_left_dates": (analysis.join_left_dates_job, analysis.JOIN_LEFT_DATES_SQL, False),
    "core_previous_launch": (analysis.core_previous_launch_job, analysis.CORE_PREVIOUS_LAUNCH_SQL, False),
    "quickest_turnarounds": (analysis.quickest_turnarounds_job, analysis.QUICKEST_TURNAROUNDS_SQL, True),
    "mean_turnaround": (analysis.mean_turnaround_job, analysis.MEAN_TURNAROUND_SQL, False),
    "top_reused_cores": (analysis.top_reused_cores_job, analysis.TOP_REUSED_CORES_SQL, True),
    "join_cores_launches": (reuse.join_cores_launches_job, reuse.JOIN_CORES_LAUNCHES_SQL, False),
    "core_launch_order": (reuse.core_launch_order_job, reuse.CORE_LAUNCH_ORDER_SQL, False),
    "join_adjacent_uses": (reuse.join_adjacent_uses_job, reuse.JOIN_ADJACENT_USES_SQL, False),
    "days_calendar": (reuse.days_calendar_job, reuse.DAYS_CALENDAR_SQL, False),
    "days_elapsed": (reuse.days_elapsed_job, reuse.DAYS_ELAPSED_SQL, False),
    "quick_reuse": (reuse.quick_reuse_job, reuse.QUICK_REUSE_SQL, False),
    "core_use_counts": (reuse.core_use_counts_job, reuse.CORE_USE_COUNTS_SQL, False),
    "most_reused_core": (reuse.most_reused_core_job, reuse.MOST_REUSED_CORE_SQL, True),
    "core_history_report": (reuse.core_history_report_job, reuse.CORE_HISTORY_REPORT_SQL, False),
    "core_reuse_streaks": (reuse.core_reuse_streaks_job, reuse.CORE_REUSE_STREAKS_SQL, False),
    "core_fleet_status": (reuse.core_fleet_status_job, reuse.CORE_FLEET_STATUS_SQL, False),
    "reuse_reliability": (reuse.reuse_reliability_job, reuse.REUSE_RELIABILITY_SQL, False),
    "launch_star_schema": (star.launch_star_schema_job, star.LAUNCH_STAR_SCHEMA_SQL, False),
    "core_use_facts": (facts.core_use_facts_job, facts.CORE_USE_FACTS_SQL, False),
    "core_cohort_activity": (reuse.core_cohort_activity_job, reuse.CORE_COHORT_ACTIVITY_SQL, False),
    "site_cadence_by_year": (reports.site_cadence_by_year_job, reports.SITE_CADENCE_BY_YEAR_SQL, False),
    "failure_causes": (reports.failure_causes_job, reports.FAILURE_CAUSES_SQL, False),
    "schedule_slip_by_site": (feed.schedule_slip_by_site_job, feed.SCHEDULE_SLIP_BY_SITE_SQL, False),
    "count_rows": (reuse.count_rows_job, reuse.COUNT_ROWS_SQL, False),
    "scan_table": (scan_table, reuse.SCAN_TABLE_SQL, False),
    "launch_year_summary": (reports.launch_year_summary_job, reports.LAUNCH_YEAR_SUMMARY_SQL, False),
    "launchpad_report": (reports.launchpad_report_job, reports.LAUNCHPAD_REPORT_SQL, False),
    "rocket_success_rate": (reports.rocket_success_rate_job, reports.ROCKET_SUCCESS_RATE_SQL, False),
    "landing_outcomes": (reports.landing_outcomes_job, reports.LANDING_OUTCOMES_SQL, False),
    "ship_assignments": (reports.ship_assignments_job, reports.SHIP_ASSIGNMENTS_SQL, False),
    "pad_turnaround": (reports.pad_turnaround_job, reports.PAD_TURNAROUND_SQL, False),
    "feed_quarantine": (feed.feed_quarantine_job, feed.FEED_QUARANTINE_SQL, False),
    "late_deliveries": (feed.late_deliveries_job, feed.LATE_DELIVERIES_SQL, False),
    "feed_latest_launches_batch": (feed.feed_latest_launches_job, feed.FEED_LATEST_LAUNCHES_SQL, False),
    "feed_change_log": (feed.feed_change_log_job, feed.FEED_CHANGE_LOG_SQL, False),
    "feed_revision_sessions": (feed.feed_revision_sessions_job, feed.FEED_REVISION_SESSIONS_SQL, False),
    "snapshot_feed_mismatch": (feed.snapshot_feed_mismatch_job, feed.SNAPSHOT_FEED_MISMATCH_SQL, False),
    "launch_version_history": (feed.launch_version_history_job, feed.LAUNCH_VERSION_HISTORY_SQL, False),
    "launch_as_of": (feed.launch_as_of_job, feed.LAUNCH_AS_OF_SQL, False),
    "feed_dedup_deliveries_batch": (feed.feed_dedup_deliveries_batch, feed.FEED_DEDUP_DELIVERIES_SQL, False),
    "dq_unique": (load.dq_unique_job, load.DQ_UNIQUE_SQL, False),
    "dq_not_null": (load.dq_not_null_job, load.DQ_NOT_NULL_SQL, False),
    "dq_relationships": (load.dq_relationships_job, load.DQ_RELATIONSHIPS_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, scale, name):
    job, sql, ordered = CASES[name]
    root = f"{data_dir}/{scale}"
    got = spark_rows(job(spark, root))
    want = sql_rows(duck(root), sql)
    assert_same(got, want, ordered)
