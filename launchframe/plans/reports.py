"""Summary reports: per year, per launch site, per rocket, per landing type and per recovery ship.

Lookups (pads, rockets, ships) are small reference tables; they are broadcast only after a bounded
row-count check, and joined after aggregation so the join sees one row per group, not per launch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.functions.columns import MICROS_A_DAY, days_elapsed, micros_between, utc_instant_sql
from launchframe.operators.metrics import broadcast_if_small, percentage
from launchframe.operators.sequences import exact_median, sequence_within
from launchframe.plans.analysis import dated_launches, keyed_docs, launchpad_counts
from launchframe.plans.tables import cores_table
from launchframe.sources.tables import read_table


def launch_year_summary(docs: DataFrame) -> DataFrame:
    """Per UTC year: launches, successes, failures, launches without a result, distinct sites."""
    return (dated_launches(docs).where(F.col("launch_time").isNotNull())
            .groupBy("launch_year")
            .agg(F.count(F.lit(1)).cast("bigint").alias("launches"),
                 F.count_if(F.col("success")).cast("bigint").alias("successes"),
                 F.count_if(~F.col("success")).cast("bigint").alias("failures"),
                 F.count_if(F.col("success").isNull()).cast("bigint").alias("unknown"),
                 F.countDistinct("launchpad").cast("bigint").alias("sites")))


def launchpad_report(docs: DataFrame, pads: DataFrame) -> DataFrame:
    """Success rate per site with the site's name and region (null when no pad matches)."""
    lookup = broadcast_if_small(pads.select(F.col("pad_id").alias("launchpad"),
                                            F.col("name").alias("pad_name"), "region"))
    rated = launchpad_counts(docs).select(
        "launchpad", "total", "successful", percentage("successful", "total").alias("rate"))
    return rated.join(lookup, "launchpad", "left").select(
        "launchpad", "pad_name", "region", "total", "successful", "rate")


def rocket_success_rate(docs: DataFrame, rockets: DataFrame) -> DataFrame:
    """Success rate per rocket with the rocket's name (null when unknown)."""
    counts = (keyed_docs(docs).where(F.col("rocket").isNotNull()).groupBy("rocket")
              .agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                   F.count_if(F.col("success")).cast("bigint").alias("successful")))
    lookup = broadcast_if_small(rockets.select(F.col("rocket_id").alias("rocket"),
                                               F.col("name").alias("rocket_name")))
    return counts.join(lookup, "rocket", "left").select(
        "rocket", "rocket_name", "total", "successful", percentage("successful", "total").alias("rate"))


def landing_outcomes(docs: DataFrame) -> DataFrame:
    """Per landing type (null is its own group): core uses, attempts, successes and rate.

    The rate is null when there were no attempts.
    """
    fields = ["core", "landing_type", "landing_attempt", "landing_success"]
    return (cores_table(docs, fields).groupBy("landing_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("core_uses"),
                 F.count_if(F.col("landing_attempt")).cast("bigint").alias("attempts"),
                 F.count_if(F.col("landing_success")).cast("bigint").alias("successes"))
            .select("landing_type", "core_uses", "attempts", "successes",
                    percentage("successes", "attempts").alias("rate")))


def ship_assignments(docs: DataFrame, ships: DataFrame) -> DataFrame:
    """Launches per recovery ship through the fairings ship list; a ship listed twice counts once."""
    listed = (keyed_docs(docs)
              .select(F.explode(F.array_distinct(F.filter(F.col("fairings").getField("ships"),
                                                          lambda s: s.isNotNull()))).alias("ship_id")))
    counts = listed.groupBy("ship_id").agg(F.count(F.lit(1)).cast("bigint").alias("launches"))
    lookup = broadcast_if_small(ships.select("ship_id", F.col("name").alias("ship_name")))
    return counts.join(lookup, "ship_id", "left").select("ship_id", "ship_name", "launches")


def pad_turnaround(docs: DataFrame) -> DataFrame:
    """Per launch site: launches, and the whole elapsed days between consecutive launches from it.

    Launches are ordered per site by parsed date (nulls last) then id, with the skew-safe sequence,
    since one busy pad can carry a large share of all launches. Gaps touching an undated launch are
    left out of the statistics; a site with fewer than two dated launches has null statistics.
    """
    dated = (dated_launches(docs).where(F.col("launchpad").isNotNull())
             .select("launchpad", "id", F.col("launch_time")))
    seq = sequence_within(dated, "launchpad", [F.col("launch_time").asc_nulls_last(), F.col("id").asc()],
                          carry=["launch_time"], position="launch_no")
    gap = days_elapsed("previous_launch_time", "launch_time")
    return (seq.groupBy("launchpad")
            .agg(F.count(F.lit(1)).cast("bigint").alias("launches"),
                 F.count(gap).cast("bigint").alias("gaps"),
                 F.min(gap).alias("min_gap_days"),
                 F.avg(gap).alias("avg_gap_days"),
                 F.max(gap).alias("max_gap_days")))


def site_cadence_by_year(docs: DataFrame) -> DataFrame:
    """Per launch site and UTC year: launches, and the median days since the site's launch before.

    A gap belongs to the year of its later launch, and repeated documents are launches of their own. The
    median is null where a year holds only the site's first launch.
    """
    dated = (dated_launches(docs).where(F.col("launchpad").isNotNull() & F.col("launch_time").isNotNull())
             .select("launchpad", "launch_year", "launch_time"))
    seq = (sequence_within(dated, "launchpad", [F.col("launch_time").asc()], carry=["launch_time"])
           .select("launchpad", "launch_year", micros_between("previous_launch_time", "launch_time").alias("gap")))
    counts = seq.groupBy("launchpad", "launch_year").agg(F.count(F.lit(1)).cast("bigint").alias("launches"))
    medians = exact_median(seq, ["launchpad", "launch_year"], "gap", "median_gap")
    return counts.join(medians, ["launchpad", "launch_year"], "left").select(
        "launchpad", "launch_year", "launches", (F.col("median_gap") / MICROS_A_DAY).alias("median_days"))


def failure_causes(docs: DataFrame, rockets: DataFrame) -> DataFrame:
    """Per rocket and failure reason: launches that list it, and how many of them were lost.

    Each launch is settled first, over all its documents, so repeated documents and repeated reasons change
    nothing. A null rocket or reason is a value of its own; a launch counts under each of its reasons.
    """
    listed = keyed_docs(docs).select("rocket", "id", F.col("success"), F.explode("failures.reason").alias("reason"))
    launches = listed.groupBy("rocket", "reason", "id").agg(F.bool_or(~F.col("success")).alias("lost"))
    causes = launches.groupBy("rocket", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("launches"),
                                                      F.count_if("lost").cast("bigint").alias("lost"))
    names = rockets.select(F.col("rocket_id").alias("rocket"), F.col("name").alias("rocket_name"))
    return causes.join(names, "rocket", "left").select("rocket", "reason", "rocket_name", "launches", "lost")


# Jobs over a folder of tables --------------------------------------------------------------------

def launch_year_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return launch_year_summary(read_table(spark, root, "launch_docs"))


def launchpad_report_job(spark: SparkSession, root: str) -> DataFrame:
    return launchpad_report(read_table(spark, root, "launch_docs"), read_table(spark, root, "pads"))


def rocket_success_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return rocket_success_rate(read_table(spark, root, "launch_docs"), read_table(spark, root, "rockets"))


def landing_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return landing_outcomes(read_table(spark, root, "launch_docs"))


def pad_turnaround_job(spark: SparkSession, root: str) -> DataFrame:
    return pad_turnaround(read_table(spark, root, "launch_docs"))


def site_cadence_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return site_cadence_by_year(read_table(spark, root, "launch_docs"))


def failure_causes_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_causes(read_table(spark, root, "launch_docs"), read_table(spark, root, "rockets"))


def ship_assignments_job(spark: SparkSession, root: str) -> DataFrame:
    return ship_assignments(read_table(spark, root, "launch_docs"), read_table(spark, root, "ships"))


# Expected-result SQL (DuckDB) --------------------------------------------------------------------------



_DATED = f"(SELECT *, {utc_instant_sql('date_utc')} AS t FROM launch_docs WHERE id IS NOT NULL)"

LAUNCH_YEAR_SUMMARY_SQL = f"""
SELECT year(t)::BIGINT AS launch_year, count(*)::BIGINT AS launches,
       count(*) FILTER (WHERE success)::BIGINT AS successes,
       count(*) FILTER (WHERE NOT success)::BIGINT AS failures,
       count(*) FILTER (WHERE success IS NULL)::BIGINT AS unknown,
       count(DISTINCT launchpad)::BIGINT AS sites
FROM {_DATED} WHERE t IS NOT NULL GROUP BY 1
"""

LAUNCHPAD_REPORT_SQL = """
SELECT c.launchpad, p.name AS pad_name, p.region, c.total, c.successful,
       c.successful::DOUBLE / c.total * 100 AS rate
FROM (SELECT launchpad, count(*)::BIGINT AS total, count(*) FILTER (WHERE success)::BIGINT AS successful
      FROM launch_docs WHERE id IS NOT NULL AND launchpad IS NOT NULL GROUP BY launchpad) c
LEFT JOIN pads p ON c.launchpad = p.pad_id
"""

ROCKET_SUCCESS_RATE_SQL = """
SELECT c.rocket, r.name AS rocket_name, c.total, c.successful, c.successful::DOUBLE / c.total * 100 AS rate
FROM (SELECT rocket, count(*)::BIGINT AS total, count(*) FILTER (WHERE success)::BIGINT AS successful
      FROM launch_docs WHERE id IS NOT NULL AND rocket IS NOT NULL GROUP BY rocket) c
LEFT JOIN rockets r ON c.rocket = r.rocket_id
"""

LANDING_OUTCOMES_SQL = """
SELECT landing_type, count(*)::BIGINT AS core_uses,
       count(*) FILTER (WHERE landing_attempt)::BIGINT AS attempts,
       count(*) FILTER (WHERE landing_success)::BIGINT AS successes,
       CASE WHEN count(*) FILTER (WHERE landing_attempt) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE landing_success))::DOUBLE
                 / count(*) FILTER (WHERE landing_attempt) * 100 END AS rate
FROM (SELECT c.core AS core, c.landing_type AS landing_type, c.landing_attempt AS landing_attempt,
             c.landing_success AS landing_success
      FROM (SELECT unnest(cores) AS c FROM launch_docs WHERE id IS NOT NULL) WHERE c.core IS NOT NULL)
GROUP BY landing_type
"""

SHIP_ASSIGNMENTS_SQL = """
SELECT l.ship_id, s.name AS ship_name, l.launches
FROM (SELECT ship_id, count(*)::BIGINT AS launches
      FROM (SELECT unnest(list_distinct(list_filter(fairings.ships, lambda x: x IS NOT NULL))) AS ship_id
            FROM launch_docs WHERE id IS NOT NULL)
      GROUP BY ship_id) l
LEFT JOIN ships s ON l.ship_id = s.ship_id
"""

PAD_TURNAROUND_SQL = f"""
SELECT launchpad, count(*)::BIGINT AS launches, count(gap)::BIGINT AS gaps, min(gap)::BIGINT AS min_gap_days,
       avg(gap)::DOUBLE AS avg_gap_days, max(gap)::BIGINT AS max_gap_days
FROM (SELECT launchpad,
             (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY launchpad ORDER BY t ASC NULLS LAST, id)))
               // 86400000000 AS gap
      FROM {_DATED} WHERE launchpad IS NOT NULL)
GROUP BY launchpad
"""

SITE_CADENCE_BY_YEAR_SQL = f"""
SELECT launchpad, year(t)::BIGINT AS launch_year, count(*)::BIGINT AS launches, median(gap) / 86400000000 AS median_days
FROM (SELECT launchpad, t, (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY launchpad ORDER BY t)))::DOUBLE AS gap
      FROM {_DATED} WHERE launchpad IS NOT NULL AND t IS NOT NULL)
GROUP BY 1, 2
"""

FAILURE_CAUSES_SQL = """
SELECT f.rocket, f.reason, r.name AS rocket_name, count(DISTINCT f.id)::BIGINT AS launches,
       count(DISTINCT CASE WHEN f.success = false THEN f.id END)::BIGINT AS lost
FROM (SELECT rocket, id, success, f.reason AS reason
      FROM (SELECT rocket, id, success, unnest(failures) AS f FROM launch_docs WHERE id IS NOT NULL)) f
LEFT JOIN rockets r ON f.rocket = r.rocket_id
GROUP BY f.rocket, f.reason, r.name
"""
