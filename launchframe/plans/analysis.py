"""Launch analyses over the raw documents: activity per period, core turnaround, site success.

All analyses read the documents with a non-null id, parse ``date_utc`` to the UTC instant and
count repeated documents every time. Null group keys form no group (a null launch site or core is
not a site or core), except where noted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchframe.functions.columns import (
    utc_instant_sql,
    array_to_text,
    days_elapsed,
    launch_month,
    launch_year,
    parse_utc_instant,
    success_label,
    year_month_label,
)
from launchframe.operators.metrics import count_by, left_fill, percentage, top_k
from launchframe.operators.nested import drop_null_keys
from launchframe.operators.sequences import sequence_within
from launchframe.plans.tables import cores_outer
from launchframe.sources.tables import read_table


def keyed_docs(docs: DataFrame) -> DataFrame:
    return drop_null_keys(docs, "id")


def dated_launches(docs: DataFrame) -> DataFrame:
    """Documents with an id, with ``launch_time``, ``launch_year`` and ``launch_month`` added."""
    t = parse_utc_instant("date_utc")
    return keyed_docs(docs).select(
        "*", t.alias("launch_time"), launch_year(t).alias("launch_year"),
        launch_month(t).alias("launch_month"))


def parse_timestamp(docs: DataFrame) -> DataFrame:
    return docs.select("id", "date_utc", parse_utc_instant("date_utc").alias("launch_time"))


def date_parts(docs: DataFrame) -> DataFrame:
    return dated_launches(docs).select("id", "launch_year", "launch_month")


def success_labels(docs: DataFrame) -> DataFrame:
    return keyed_docs(docs).select("id", "success", success_label("success").alias("launch_success"))


def ships_text(docs: DataFrame) -> DataFrame:
    return docs.select("id", array_to_text(F.col("fairings").getField("ships")).alias("ships_text"))


def launches_per_year(docs: DataFrame) -> DataFrame:
    return (count_by(dated_launches(docs), ["launch_year"], "launch_count", drop_null_keys=True)
            .orderBy("launch_year"))


def launches_per_month(docs: DataFrame) -> DataFrame:
    return count_by(dated_launches(docs), ["launch_year", "launch_month"], "launch_count",
                    drop_null_keys=True)


def year_month_labels(docs: DataFrame) -> DataFrame:
    return launches_per_month(docs).select(
        "launch_year", "launch_month", year_month_label("launch_year", "launch_month").alias("label"))


def busiest_months(docs: DataFrame, k: int | None = None) -> DataFrame:
    """Months by launch count, busiest first; ties by year then month; first ``k`` rows."""
    labelled = launches_per_month(docs).select(
        "launch_year", "launch_month", "launch_count",
        year_month_label("launch_year", "launch_month").alias("label"))
    return top_k(labelled, [F.desc("launch_count"), F.asc("launch_year"), F.asc("launch_month")], k)


def launchpad_counts(docs: DataFrame) -> DataFrame:
    """Launches and successful launches per site, fused into one aggregate (one shuffle)."""
    return (keyed_docs(docs).where(F.col("launchpad").isNotNull())
            .groupBy("launchpad")
            .agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                 F.count_if(F.col("success")).cast("bigint").alias("successful")))


def launchpad_success_rate(docs: DataFrame) -> DataFrame:
    """``successful / total * 100`` per site, best first, ties by site."""
    rated = launchpad_counts(docs).select(
        "launchpad", "total", "successful", percentage("successful", "total").alias("rate"))
    return rated.orderBy(F.desc("rate"), F.asc("launchpad"))


def launchpad_left_fill(docs: DataFrame) -> DataFrame:
    """Per-site totals joined to per-site success counts; a site without successes gets 0.

    Kept as the two-aggregate form because the join-and-fill is the operator itself; both sides
    are hash partitioned on ``launchpad`` by their aggregates, so the join adds no shuffle.
    """
    sited = keyed_docs(docs).where(F.col("launchpad").isNotNull())
    total = count_by(sited, ["launchpad"], "total")
    ok = count_by(sited.where(F.col("success")), ["launchpad"], "successful")
    return left_fill(total, ok, ["launchpad"], {"successful": 0}).select("launchpad", "total", "successful")


def successful_launches(docs: DataFrame) -> DataFrame:
    """Launches labelled 'Success' (exact, case-sensitive comparison of the label)."""
    return (keyed_docs(docs).where(success_label("success") == F.lit("Success"))
            .select("id", "launchpad", "date_utc"))


def core_dates(docs: DataFrame, launches: DataFrame | None = None) -> DataFrame:
    """Every cores element (null cores and empty arrays kept) with its launch's parsed date.

    A left lookup on ``id`` against every keyed document: an id present k times gives k rows for
    each element of each copy. The lookup side grows with the data, so the join is left to the
    planner (sort-merge, or broadcast when adaptive execution measures it small). ``launches`` limits
    the elements to those of some documents.
    """
    dates = keyed_docs(docs).select(F.col("id"), parse_utc_instant("date_utc").alias("date_utc"))
    return cores_outer(docs if launches is None else launches, ["core"]).select("id", "core_id").join(dates, "id", "left")


def core_previous_launch(docs: DataFrame) -> DataFrame:
    """Each core use with the date of the same core's previous use (null on a first use).

    Per core, uses are ordered by date (nulls last) then launch id, using the skew-safe sequence
    so a heavily reused core is spread over many tasks. Null cores get no previous use, and launches
    without cores give no rows.
    """
    uses = core_dates(docs, docs.where(F.size("cores") > 0))
    seq = sequence_within(uses, "core_id",
                          [F.col("date_utc").asc_nulls_last(), F.col("id").asc()],
                          carry=["date_utc"], position="use_number")
    return seq.select("id", "core_id", "date_utc", F.col("previous_date_utc").alias("previous_day"))


def turnarounds(docs: DataFrame) -> DataFrame:
    """Gaps in whole elapsed days between consecutive uses of a core; null gaps dropped."""
    return (core_previous_launch(docs)
            .select("id", "core_id", "date_utc", "previous_day",
                    days_elapsed("previous_day", "date_utc").alias("date_diff"))
            .where(F.col("date_diff").isNotNull()))


def quickest_of(gaps: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` shortest gaps; ties by core, date, then launch id."""
    return top_k(gaps, [F.asc("date_diff"), F.asc("core_id"), F.asc("date_utc"), F.asc("id")], k)


def mean_of(gaps: DataFrame) -> DataFrame:
    """Plain mean of every gap, pooled over all cores; null when there are none."""
    return gaps.agg(F.avg("date_diff").cast("double").alias("avg_days"))


def quickest_turnarounds(docs: DataFrame, k: int = 5) -> DataFrame:
    return quickest_of(turnarounds(docs), k)


def mean_turnaround(docs: DataFrame) -> DataFrame:
    return mean_of(turnarounds(docs))


def top_reused_cores(docs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cores with the most elements in the documents; null cores ignored."""
    counts = count_by(cores_outer(docs, ["core"]), ["core_id"], "counts", drop_null_keys=True)
    return top_k(counts, [F.desc("counts"), F.asc("core_id")], k)


def analysis_report(docs: DataFrame, top: int = 5) -> DataFrame:
    """All analysis results in one long table: ``(section, rank, item, value)``.

    ``rank`` orders rows within a section; ``item`` names the row (year, month label, core, site);
    ``value`` holds the section's number (count, days or percentage).
    """
    def section(name: str, df: DataFrame, item, value, order) -> DataFrame:
        w = Window.partitionBy(F.lit(name)).orderBy(*order)
        return df.select(F.lit(name).alias("section"), F.row_number().over(w).cast("bigint").alias("rank"),
                         item.cast("string").alias("item"), value.cast("double").alias("value"))

    gaps = turnarounds(docs)
    parts = [
        section("launches_per_year", launches_per_year(docs), F.col("launch_year"), F.col("launch_count"),
                [F.asc("launch_year")]),
        section("launches_per_month", busiest_months(docs), F.col("label"), F.col("launch_count"),
                [F.desc("launch_count"), F.asc("launch_year"), F.asc("launch_month")]),
        section("top_reused_cores", top_reused_cores(docs, top), F.col("core_id"), F.col("counts"),
                [F.desc("counts"), F.asc("core_id")]),
        section("quickest_turnarounds", quickest_of(gaps, top),
                F.concat_ws(" ", "core_id", "id"), F.col("date_diff"),
                [F.asc("date_diff"), F.asc("core_id"), F.asc("date_utc"), F.asc("id")]),
        section("mean_turnaround", mean_of(gaps), F.lit("all cores"), F.col("avg_days"),
                [F.asc("avg_days")]),
        section("launchpad_success_rate", launchpad_success_rate(docs), F.col("launchpad"), F.col("rate"),
                [F.desc("rate"), F.asc("launchpad")]),
    ]
    return reduce(DataFrame.unionByName, parts)


# Jobs over a folder of tables --------------------------------------------------------------------

def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "launch_docs")


def parse_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_timestamp(_docs(spark, root))


def date_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return date_parts(_docs(spark, root))


def success_label_job(spark: SparkSession, root: str) -> DataFrame:
    return success_labels(_docs(spark, root))


def array_to_text_job(spark: SparkSession, root: str) -> DataFrame:
    return ships_text(_docs(spark, root))


def launches_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    return launches_per_year(_docs(spark, root))


def launches_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return launches_per_month(_docs(spark, root))


def year_month_label_job(spark: SparkSession, root: str) -> DataFrame:
    return year_month_labels(_docs(spark, root))


def busiest_months_job(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    return busiest_months(_docs(spark, root), k)


def launchpad_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return launchpad_counts(_docs(spark, root))


def launchpad_success_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return launchpad_success_rate(_docs(spark, root))


def join_left_fill_job(spark: SparkSession, root: str) -> DataFrame:
    return launchpad_left_fill(_docs(spark, root))


def filter_compare_job(spark: SparkSession, root: str) -> DataFrame:
    return successful_launches(_docs(spark, root))


def join_left_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return core_dates(_docs(spark, root))


def core_previous_launch_job(spark: SparkSession, root: str) -> DataFrame:
    return core_previous_launch(_docs(spark, root))


def quickest_turnarounds_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return quickest_turnarounds(_docs(spark, root), k)


def mean_turnaround_job(spark: SparkSession, root: str) -> DataFrame:
    return mean_turnaround(_docs(spark, root))


def top_reused_cores_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return top_reused_cores(_docs(spark, root), k)


def launch_analysis_report_job(spark: SparkSession, root: str) -> DataFrame:
    return analysis_report(_docs(spark, root))


# Expected-result SQL (DuckDB, tables as views under their names) used to test the analyses ------------

_T = utc_instant_sql("date_utc")
_KEYED_DATED = f"(SELECT *, {_T} AS launch_time FROM launch_docs WHERE id IS NOT NULL)"
_CORE_DATES = f"""
(SELECT o.id, o.core_id, d.launch_time AS date_utc
 FROM (SELECT d.id, t.c.core AS core_id FROM launch_docs d
       LEFT JOIN LATERAL (SELECT unnest(d.cores) AS c) t ON true WHERE d.id IS NOT NULL) o
 LEFT JOIN {_KEYED_DATED} d ON o.id = d.id)
"""
_TURNAROUNDS = f"""
(SELECT id, core_id, date_utc, previous_day,
        (epoch_us(date_utc) - epoch_us(previous_day)) // 86400000000 AS date_diff
 FROM (SELECT id, core_id, date_utc,
              CASE WHEN core_id IS NULL THEN NULL ELSE lag(date_utc) OVER
                (PARTITION BY core_id ORDER BY date_utc ASC NULLS LAST, id) END AS previous_day
       FROM {_CORE_DATES})
 WHERE (epoch_us(date_utc) - epoch_us(previous_day)) // 86400000000 IS NOT NULL)
"""

PARSE_TIMESTAMP_SQL = f"SELECT id, date_utc, {_T} AS launch_time FROM launch_docs"

DATE_PARTS_SQL = f"""
SELECT id, year(launch_time)::BIGINT AS launch_year, month(launch_time)::BIGINT AS launch_month
FROM {_KEYED_DATED}
"""

SUCCESS_LABEL_SQL = """
SELECT id, success, CASE WHEN success THEN 'Success' ELSE 'Failure' END AS launch_success
FROM launch_docs WHERE id IS NOT NULL
"""

ARRAY_TO_TEXT_SQL = """
SELECT id, array_to_string(list_filter(fairings.ships, lambda s: s IS NOT NULL), ',') AS ships_text
FROM launch_docs
"""

LAUNCHES_PER_YEAR_SQL = f"""
SELECT year(launch_time)::BIGINT AS launch_year, count(*)::BIGINT AS launch_count
FROM {_KEYED_DATED} WHERE launch_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""

LAUNCHES_PER_MONTH_SQL = f"""
SELECT year(launch_time)::BIGINT AS launch_year, month(launch_time)::BIGINT AS launch_month,
       count(*)::BIGINT AS launch_count
FROM {_KEYED_DATED} WHERE launch_time IS NOT NULL GROUP BY 1, 2
"""

YEAR_MONTH_LABEL_SQL = f"""
SELECT launch_year, launch_month, launch_year::VARCHAR || '-' || launch_month::VARCHAR AS label
FROM ({LAUNCHES_PER_MONTH_SQL})
"""

BUSIEST_MONTHS_SQL = f"""
SELECT launch_year, launch_month, launch_count,
       launch_year::VARCHAR || '-' || launch_month::VARCHAR AS label
FROM ({LAUNCHES_PER_MONTH_SQL}) ORDER BY launch_count DESC, launch_year, launch_month
"""

LAUNCHPAD_COUNTS_SQL = """
SELECT launchpad, count(*)::BIGINT AS total, count_if(success)::BIGINT AS successful
FROM launch_docs WHERE id IS NOT NULL AND launchpad IS NOT NULL GROUP BY launchpad
"""

LAUNCHPAD_SUCCESS_RATE_SQL = f"""
SELECT launchpad, total, successful, successful::DOUBLE / total * 100 AS rate
FROM ({LAUNCHPAD_COUNTS_SQL}) ORDER BY rate DESC, launchpad
"""

JOIN_LEFT_FILL_SQL = LAUNCHPAD_COUNTS_SQL

FILTER_COMPARE_SQL = """
SELECT id, launchpad, date_utc FROM launch_docs WHERE id IS NOT NULL AND success IS TRUE
"""

JOIN_LEFT_DATES_SQL = f"SELECT id, core_id, date_utc FROM {_CORE_DATES}"

CORE_PREVIOUS_LAUNCH_SQL = f"""
SELECT u.id, u.use.core AS core_id, d.launch_time AS date_utc,
       CASE WHEN u.use.core IS NULL THEN NULL ELSE lag(d.launch_time) OVER
         (PARTITION BY u.use.core ORDER BY d.launch_time ASC NULLS LAST, u.id) END AS previous_day
FROM (SELECT id, unnest(cores) AS use FROM launch_docs WHERE id IS NOT NULL) u
LEFT JOIN {_KEYED_DATED} d ON u.id = d.id
"""

QUICKEST_TURNAROUNDS_SQL = f"""
SELECT id, core_id, date_utc, previous_day, date_diff::BIGINT AS date_diff FROM {_TURNAROUNDS}
ORDER BY date_diff, core_id, date_utc, id LIMIT 5
"""

MEAN_TURNAROUND_SQL = f"SELECT avg(date_diff)::DOUBLE AS avg_days FROM {_TURNAROUNDS}"

TOP_REUSED_CORES_SQL = """
SELECT c.core AS core_id, count(*)::BIGINT AS counts
FROM (SELECT unnest(cores) AS c FROM launch_docs WHERE id IS NOT NULL)
WHERE c.core IS NOT NULL GROUP BY 1 ORDER BY counts DESC, core_id LIMIT 5
"""
