"""Booster ("core") reuse questions over the warehouse tables.

Every question starts from the same relation: each core use dated by its launch
(``loaded_cores JOIN loaded_launches ON launch_id``, repeats multiplying), ordered per core by
``date_utc`` (nulls last) then ``launch_id``. Consecutive uses are paired with a skew-safe sequence
(``operators.sequences``) instead of a row-number self-join: one ordered pass, no
join of the relation with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchframe.functions.columns import days_calendar, days_elapsed
from launchframe.operators.metrics import count_by, percentage, top_k
from launchframe.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from launchframe.operators.sequences import sequence_within
from launchframe.sources.tables import read_table


def use_order() -> list:
    """Each core's uses: by date, nulls last, then launch id; full ties are interchangeable."""
    return [F.col("date_utc").asc_nulls_last(), F.col("launch_id").asc()]


def dated_uses(cores: DataFrame, launches: DataFrame) -> DataFrame:
    """``(core, launch_id, flight, date_utc)`` per matching cores/launches pair (inner join).

    Both sides grow with the data, so no broadcast is forced: the planner picks a sort-merge join
    on ``launch_id`` and adaptive execution turns it into a broadcast at run time when the launches
    side turns out small.
    """
    return (cores.select("core", "launch_id", "flight")
            .join(launches.select("launch_id", "date_utc"), "launch_id", "inner")
            .select("core", "launch_id", "flight", "date_utc"))


def ordered_uses(uses: DataFrame) -> DataFrame:
    """Adds ``launch_order`` and the previous use's ``launch_id`` and ``date_utc`` per core."""
    return sequence_within(uses, "core", use_order(), carry=["launch_id", "date_utc"],
                           position="launch_order")


def core_launch_order(uses: DataFrame) -> DataFrame:
    """``(core, launch_id, date_utc, launch_order)``: each core's uses numbered from 1."""
    return ordered_uses(uses.select("core", "launch_id", "date_utc")).select(
        "core", "launch_id", "date_utc", "launch_order")


def adjacent_uses(uses: DataFrame) -> DataFrame:
    """Each use after a core's first, paired with the use just before it."""
    return (ordered_uses(uses.select("core", "launch_id", "date_utc"))
            .where(F.col("launch_order") > 1)
            .select("core", "launch_order", "launch_id",
                    F.col("date_utc").alias("current_launch_date"),
                    F.col("previous_launch_id"),
                    F.col("previous_date_utc").alias("previous_launch_date")))


def gap_days(pairs: DataFrame) -> DataFrame:
    """Both day counts for each adjacent pair: calendar boundaries and whole elapsed days."""
    return pairs.select(
        "core", "launch_order",
        days_calendar("current_launch_date", "previous_launch_date").alias("days_calendar"),
        days_elapsed("previous_launch_date", "current_launch_date").alias("days_elapsed"))


def quick_reuse(uses: DataFrame, max_days: int = 50) -> DataFrame:
    """Consecutive uses of a core fewer than ``max_days`` calendar days apart.

    Calendar days (``datediff``): 23:00 to 01:00 the next day counts 1. A null date gives no row.
    """
    return (adjacent_uses(uses)
            .select("core", "current_launch_date", "previous_launch_date",
                    days_calendar("current_launch_date", "previous_launch_date").alias("days_between"))
            .where(F.col("days_between") < max_days))


def core_use_counts(cores: DataFrame) -> DataFrame:
    """Uses per core, first flight included; a null core forms one group as in SQL.

    ``groupBy`` aggregates partially before the shuffle, so a hot core costs one row per task.
    """
    return count_by(cores, ["core"], name="reuse_count")


def most_reused_core(cores: DataFrame) -> DataFrame:
    """The single most used core; a tie goes to the smallest core value."""
    return top_k(core_use_counts(cores), [F.desc("reuse_count"), F.asc("core")], 1)


def core_history(uses: DataFrame, max_days: int = 50) -> DataFrame:
    """Per core: uses, first and last dated launch, shortest calendar gap and quick reuses."""
    seq = ordered_uses(uses.select("core", "launch_id", "date_utc"))
    gap = days_calendar("date_utc", "previous_date_utc")
    return (seq.groupBy("core").agg(
        F.count(F.lit(1)).cast("bigint").alias("uses"),
        F.min("date_utc").alias("first_launch"),
        F.max("date_utc").alias("last_launch"),
        F.min(F.when(F.col("launch_order") > 1, gap)).alias("min_gap_days"),
        F.count_if((F.col("launch_order") > 1) & (gap < max_days)).cast("bigint").alias("quick_reuses")))


def reuse_streaks(uses: DataFrame, max_days: int = 50) -> DataFrame:
    """Maximal runs of a core's consecutive uses, each fewer than ``max_days`` calendar days after
    the one before; only runs of two or more uses.

    Two skew-safe passes: the first dates each use's predecessor, the second numbers streaks by a
    running count of breaks (a first use, a gap of ``max_days`` or more, or an undated use).
    """
    seq = ordered_uses(uses.select("core", "launch_id", "date_utc"))
    quick = F.coalesce(days_calendar("date_utc", "previous_date_utc") < max_days, F.lit(False))
    flagged = seq.select("core", "launch_id", "date_utc",
                         F.when(quick, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("breaks"))
    numbered = sequence_within(flagged, "core", use_order(), carry=[], position="launch_order",
                               running=["breaks"])
    return (numbered.groupBy("core", "breaks_running")
            .agg(F.min("date_utc").alias("streak_start"), F.max("date_utc").alias("streak_end"),
                 F.count(F.lit(1)).cast("bigint").alias("uses"))
            .where(F.col("uses") >= 2)
            .select("core", "streak_start", "streak_end", "uses",
                    days_calendar("streak_end", "streak_start").alias("span_days")))


def fleet_status(cores: DataFrame, launches: DataFrame) -> DataFrame:
    """Per core: uses, and its latest use (by date, undated last, then launch id) with that use's
    landing outcome; ``in_service`` when that landing succeeded.

    ``max_by`` aggregates partially on the map side, so a hot core costs one row per task. Each
    ordering field is preceded by a not-null flag so nulls rank lowest, and full ties are broken
    by the landing outcome to keep the answer reproducible.
    """
    uses = (cores.select("core", "launch_id", "landing_attempt", "landing_success")
            .join(launches.select("launch_id", "date_utc"), "launch_id", "inner"))
    key = F.struct(F.col("date_utc").isNotNull(), F.col("date_utc"), F.col("launch_id"),
                   F.col("landing_success").isNotNull(), F.col("landing_success"),
                   F.col("landing_attempt").isNotNull(), F.col("landing_attempt"))
    last = F.max_by(F.struct("launch_id", "date_utc", "landing_attempt", "landing_success"), key)
    return (uses.groupBy("core")
            .agg(F.count(F.lit(1)).cast("bigint").alias("uses"), last.alias("_last"))
            .select("core", "uses", F.col("_last.launch_id").alias("last_launch_id"),
                    F.col("_last.date_utc").alias("last_launch_date"),
                    F.col("_last.landing_attempt").alias("last_landing_attempt"),
                    F.col("_last.landing_success").alias("last_landing_success"),
                    F.coalesce(F.col("_last.landing_success"), F.lit(False)).alias("in_service")))


def core_cohort_activity(uses: DataFrame) -> DataFrame:
    """Per year of first flight and later year: cores still flying, their uses, and their share of the cohort.

    Uses without a date are left out. Each core is first reduced to one row a year, so a core with very many
    uses is small before it is followed through the years.
    """
    yearly = (uses.where(F.col("date_utc").isNotNull()).groupBy("core", F.year("date_utc").cast("bigint").alias("launch_year"))
              .agg(F.count(F.lit(1)).alias("uses")))
    cohort = F.min("launch_year").over(Window.partitionBy("core")).alias("first_year")
    active = yearly.select(cohort, "launch_year", "uses").groupBy("first_year", "launch_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_cores"), F.sum("uses").cast("bigint").alias("uses"))
    size = F.max(F.when(F.col("launch_year") == F.col("first_year"), F.col("active_cores"))).over(Window.partitionBy("first_year"))
    return active.select("*", (F.col("active_cores") / size).alias("active_share"))


def flown_launches(launches: DataFrame) -> DataFrame:
    """``launch_id``, ``date_utc`` and ``success`` of flown, dated launches that have one row; equal rows count once."""
    row = F.first(F.struct("upcoming", "date_utc", "success")).alias("l")
    single = launches.distinct().groupBy("launch_id").agg(F.count(F.lit(1)).alias("rows"), row).where("rows = 1")
    return single.select("launch_id", "l.*").where(~F.col("upcoming") & F.col("date_utc").isNotNull()).drop("upcoming")


def reuse_reliability(cores: DataFrame, launches: DataFrame, quick_days: int = 50) -> DataFrame:
    """Launch and landing success of cores on their 'first' use, after a 'quick' turnaround and after a 'slow' one.

    A use is a different pair of core and launch, so loading a run twice changes nothing. Rates are percentages;
    a landing rate without attempts is null.
    """
    tried = F.coalesce(F.bool_or("landing_attempt"), F.lit(False)).alias("attempted")
    landed = F.coalesce(F.bool_or("landing_success"), F.lit(False)).alias("landed")
    uses = cores.groupBy("core", "launch_id").agg(tried, landed).join(flown_launches(launches), "launch_id")
    seq = sequence_within(uses, "core", use_order(), carry=["date_utc"])
    reuse = (F.when(F.col("position") == 1, "first")
             .when(days_calendar("date_utc", "previous_date_utc") < quick_days, "quick").otherwise("slow"))
    return seq.groupBy(reuse.alias("reuse")).agg(
        F.count(F.lit(1)).alias("uses"), F.count_if("success").alias("successes"), F.count_if("attempted").alias("attempts"),
        F.count_if("landed").alias("landings")).select("reuse", "uses", "successes", percentage("successes", "uses").alias("success_rate"),
                                                       "attempts", "landings", percentage("landings", "attempts").alias("landing_rate"))


def core_survival(cores: DataFrame, launches: DataFrame) -> DataFrame:
    """Per number of flights: cores at risk, lost and still in service, and the share expected to survive so many.

    A core that landed on its latest date is in service; it counts as at risk up to its flights and is then left
    out, not lost (the product-limit estimate). The result has a row for each number of flights that occurs.
    """
    dates = launches.where(~F.col("upcoming") & F.col("date_utc").isNotNull()).groupBy("launch_id").agg(F.min("date_utc").alias("date_utc"))
    uses = cores.groupBy("core", "launch_id").agg(F.coalesce(F.bool_or("landing_success"), F.lit(False)).alias("landed"))
    latest = F.max(F.struct("date_utc", "landed")).alias("latest")
    life = uses.join(dates, "launch_id").groupBy("core").agg(F.count(F.lit(1)).alias("flights"), latest)
    ends = life.groupBy("flights").agg(F.count_if(~F.col("latest.landed")).alias("lost"), F.count_if("latest.landed").alias("in_service"))
    at_risk = F.sum(F.col("lost") + F.col("in_service")).over(Window.orderBy(F.desc("flights"))).alias("at_risk")
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(Window.orderBy("flights").rowsBetween(Window.unboundedPreceding, 0))
    return ends.select("flights", at_risk, "lost", "in_service").withColumn("survival", survival)


# Jobs over a folder of tables --------------------------------------------------------------------

def _uses(spark: SparkSession, root: str) -> DataFrame:
    return dated_uses(read_table(spark, root, "loaded_cores"), read_table(spark, root, "loaded_launches"))


def join_cores_launches_job(spark: SparkSession, root: str) -> DataFrame:
    return _uses(spark, root)


def reuse_reliability_job(spark: SparkSession, root: str) -> DataFrame:
    return reuse_reliability(read_table(spark, root, "loaded_cores"), read_table(spark, root, "loaded_launches"))


def core_survival_job(spark: SparkSession, root: str) -> DataFrame:
    return core_survival(read_table(spark, root, "loaded_cores"), read_table(spark, root, "loaded_launches"))


def core_cohort_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return core_cohort_activity(_uses(spark, root))


def core_launch_order_job(spark: SparkSession, root: str) -> DataFrame:
    return core_launch_order(_uses(spark, root))


def join_adjacent_uses_job(spark: SparkSession, root: str) -> DataFrame:
    return adjacent_uses(_uses(spark, root))


def days_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return gap_days(adjacent_uses(_uses(spark, root))).select("core", "launch_order", "days_calendar")


def days_elapsed_job(spark: SparkSession, root: str) -> DataFrame:
    return gap_days(adjacent_uses(_uses(spark, root))).select("core", "launch_order", "days_elapsed")


def quick_reuse_job(spark: SparkSession, root: str, max_days: int = 50) -> DataFrame:
    return quick_reuse(_uses(spark, root), max_days)


def core_use_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return core_use_counts(read_table(spark, root, "loaded_cores"))


def most_reused_core_job(spark: SparkSession, root: str) -> DataFrame:
    return most_reused_core(read_table(spark, root, "loaded_cores"))


def core_history_report_job(spark: SparkSession, root: str, max_days: int = 50) -> DataFrame:
    return core_history(_uses(spark, root), max_days)


def core_reuse_streaks_job(spark: SparkSession, root: str, max_days: int = 50) -> DataFrame:
    return reuse_streaks(_uses(spark, root), max_days)


def core_fleet_status_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_status(read_table(spark, root, "loaded_cores"), read_table(spark, root, "loaded_launches"))


def count_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the warehouse launches and cores tables, repeats included."""
    launches = read_table(spark, root, "loaded_launches")
    cores = read_table(spark, root, "loaded_cores")
    return (launches.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit("launches").alias("table_name"), "row_count")
            .unionByName(cores.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                         .select(F.lit("cores").alias("table_name"), "row_count")))


# Expected-result SQL (DuckDB): each core's uses as one sorted list, whose neighbours are paired -----

_USES = """
(SELECT c.core, c.launch_id, c.flight, l.date_utc
 FROM loaded_cores c JOIN loaded_launches l ON c.launch_id = l.launch_id)
"""
_HISTORIES = f"""
(SELECT core, list({{'day': date_utc, 'launch': launch_id}} ORDER BY date_utc ASC NULLS LAST, launch_id) AS history
 FROM {_USES} GROUP BY core)
"""
_NUMBERED = f"""
(SELECT core, history[place].launch AS launch_id, history[place].day AS date_utc, place AS launch_order
 FROM (SELECT core, history, unnest(range(1, len(history) + 1)) AS place FROM {_HISTORIES}))
"""
_PAIRS = f"""
(SELECT core, place AS launch_order, history[place].launch AS launch_id, history[place].day AS current_launch_date,
        history[place - 1].launch AS previous_launch_id, history[place - 1].day AS previous_launch_date
 FROM (SELECT core, history, unnest(range(2, len(history) + 1)) AS place FROM {_HISTORIES}))
"""

JOIN_CORES_LAUNCHES_SQL = f"SELECT core, launch_id, flight, date_utc FROM {_USES}"

CORE_LAUNCH_ORDER_SQL = f"SELECT core, launch_id, date_utc, launch_order::BIGINT AS launch_order FROM {_NUMBERED}"

JOIN_ADJACENT_USES_SQL = f"""
SELECT core, launch_order::BIGINT AS launch_order, launch_id, current_launch_date, previous_launch_id,
       previous_launch_date FROM {_PAIRS}
"""

DAYS_CALENDAR_SQL = f"""
SELECT core, launch_order::BIGINT AS launch_order,
       date_diff('day', previous_launch_date::DATE, current_launch_date::DATE)::BIGINT AS days_calendar
FROM {_PAIRS}
"""

DAYS_ELAPSED_SQL = f"""
SELECT core, launch_order::BIGINT AS launch_order,
       ((epoch_us(current_launch_date) - epoch_us(previous_launch_date)) // 86400000000)::BIGINT AS days_elapsed
FROM {_PAIRS}
"""

REUSE_RELIABILITY_SQL = """
WITH launches AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY launch_id) AS n FROM (SELECT DISTINCT * FROM loaded_launches))
                  WHERE n = 1 AND upcoming = false AND date_utc IS NOT NULL),
     uses AS (SELECT c.core, l.launch_id, l.date_utc, l.success, coalesce(bool_or(landing_attempt), false) AS attempted,
                     coalesce(bool_or(landing_success), false) AS landed
              FROM loaded_cores c JOIN launches l ON c.launch_id = l.launch_id GROUP BY ALL),
     gaps AS (SELECT *, date_diff('day', lag(date_utc) OVER (PARTITION BY core ORDER BY date_utc, launch_id), date_utc) AS gap FROM uses)
SELECT CASE WHEN gap IS NULL THEN 'first' WHEN gap < 50 THEN 'quick' ELSE 'slow' END AS reuse, count(*)::BIGINT AS uses,
       count(*) FILTER (WHERE success)::BIGINT AS successes, count(*) FILTER (WHERE success) * 100.0::DOUBLE / count(*) AS success_rate,
       count(*) FILTER (WHERE attempted)::BIGINT AS attempts, count(*) FILTER (WHERE landed)::BIGINT AS landings,
       CASE WHEN count(*) FILTER (WHERE attempted) > 0
            THEN count(*) FILTER (WHERE landed) * 100.0::DOUBLE / count(*) FILTER (WHERE attempted) END AS landing_rate
FROM gaps GROUP BY 1
"""

CORE_COHORT_ACTIVITY_SQL = """
WITH uses AS (SELECT c.core, year(l.date_utc)::BIGINT AS y FROM loaded_cores c JOIN loaded_launches l USING (launch_id)
              WHERE l.date_utc IS NOT NULL),
     first_uses AS (SELECT core, min(y) AS first_year FROM uses GROUP BY core),
     sizes AS (SELECT first_year, count(*) AS size FROM first_uses GROUP BY first_year)
SELECT f.first_year, u.y AS launch_year, count(DISTINCT u.core)::BIGINT AS active_cores, count(*)::BIGINT AS uses,
       count(DISTINCT u.core)::DOUBLE / s.size AS active_share
FROM uses u JOIN first_uses f ON u.core = f.core JOIN sizes s ON f.first_year = s.first_year
GROUP BY f.first_year, u.y, s.size
"""

QUICK_REUSE_SQL = f"""
SELECT core, current_launch_date, previous_launch_date,
       date_diff('day', previous_launch_date::DATE, current_launch_date::DATE)::BIGINT AS days_between
FROM {_PAIRS}
WHERE date_diff('day', previous_launch_date::DATE, current_launch_date::DATE) < 50
"""

CORE_REUSE_STREAKS_SQL = f"""
SELECT core, min(date_utc) AS streak_start, max(date_utc) AS streak_end, count(*)::BIGINT AS uses,
       date_diff('day', min(date_utc)::DATE, max(date_utc)::DATE)::BIGINT AS span_days
FROM (SELECT n.core, n.date_utc,
             sum(CASE WHEN date_diff('day', p.date_utc::DATE, n.date_utc::DATE) < 50 THEN 0 ELSE 1 END)
               OVER (PARTITION BY n.core ORDER BY n.launch_order) AS streak
      FROM {_NUMBERED} n LEFT JOIN {_NUMBERED} p ON n.core = p.core AND n.launch_order = p.launch_order + 1)
GROUP BY core, streak HAVING count(*) >= 2
"""

CORE_FLEET_STATUS_SQL = """
SELECT core, uses, launch_id AS last_launch_id, date_utc AS last_launch_date,
       landing_attempt AS last_landing_attempt, landing_success AS last_landing_success,
       coalesce(landing_success, false) AS in_service
FROM (SELECT c.core, c.launch_id, l.date_utc, c.landing_attempt, c.landing_success,
             count(*) OVER (PARTITION BY c.core) AS uses,
             row_number() OVER (PARTITION BY c.core ORDER BY l.date_utc DESC NULLS LAST, c.launch_id DESC,
                                c.landing_success DESC NULLS LAST, c.landing_attempt DESC NULLS LAST) AS rn
      FROM loaded_cores c JOIN loaded_launches l ON c.launch_id = l.launch_id)
WHERE rn = 1
"""

CORE_USE_COUNTS_SQL = "SELECT core, count(*)::BIGINT AS reuse_count FROM loaded_cores GROUP BY core"

MOST_REUSED_CORE_SQL = f"({CORE_USE_COUNTS_SQL}) ORDER BY reuse_count DESC, core LIMIT 1"

COUNT_ROWS_SQL = """
SELECT 'launches' AS table_name, count(*)::BIGINT AS row_count FROM loaded_launches
UNION ALL SELECT 'cores', count(*)::BIGINT FROM loaded_cores
"""

SCAN_TABLE_SQL = "SELECT * FROM loaded_cores"

CORE_HISTORY_REPORT_SQL = f"""
SELECT n.core, count(*)::BIGINT AS uses, min(n.date_utc) AS first_launch, max(n.date_utc) AS last_launch,
       min(date_diff('day', p.date_utc::DATE, n.date_utc::DATE))::BIGINT AS min_gap_days,
       count(*) FILTER (WHERE date_diff('day', p.date_utc::DATE, n.date_utc::DATE) < 50)::BIGINT AS quick_reuses
FROM {_NUMBERED} n LEFT JOIN {_NUMBERED} p ON n.core = p.core AND n.launch_order = p.launch_order + 1
GROUP BY n.core
"""


# Approximate questions: bounded cost however many cores there are --------------------------------

def approx_distinct_cores_per_year(uses: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC year: exact uses and a HyperLogLog++ estimate of distinct cores."""
    return (uses.where(F.col("date_utc").isNotNull())
            .groupBy(F.year("date_utc").cast("bigint").alias("launch_year"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("uses"),
                 approx_distinct("core", relative_error).alias("distinct_cores")))


def approx_turnaround_quantiles(cores: DataFrame, launches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile calendar-day gap per rocket of the later use.

    Gaps come from the same skew-safe sequence as ``quick_reuse`` (no day limit); quantiles are
    mergeable summaries, so the few rockets (hot groups by nature) aggregate partially per task.
    """
    uses = (cores.select("core", "launch_id")
            .join(launches.select("launch_id", "date_utc", "rocket"), "launch_id", "inner"))
    # Full ties (same core, date and launch id) are interchangeable; ordering them by rocket too
    # makes the rocket each gap is counted under reproducible.
    seq = sequence_within(uses, "core", use_order() + [F.col("rocket").asc_nulls_last()],
                          carry=["date_utc"], position="launch_order")
    gaps = (seq.where(F.col("rocket").isNotNull())
            .select("rocket", days_calendar("date_utc", "previous_date_utc").alias("gap"))
            .where(F.col("gap").isNotNull()))
    q = approx_quantiles("gap", [0.5, 0.9], accuracy)
    return (gaps.groupBy("rocket")
            .agg(F.count(F.lit(1)).cast("bigint").alias("gaps"), q.alias("_q"))
            .select("rocket", "gaps", F.col("_q")[0].cast("bigint").alias("p50_days"),
                    F.col("_q")[1].cast("bigint").alias("p90_days")))


def approx_heavy_cores(cores: DataFrame, share: float = 0.05) -> DataFrame:
    """Cores holding at least ``share`` of all core rows (bounded-memory heavy hitters)."""
    return heavy_hitters(cores, "core", share).select("core", "approx_uses")


def approx_distinct_cores_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_cores_per_year(_uses(spark, root))


def approx_turnaround_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_turnaround_quantiles(read_table(spark, root, "loaded_cores"),
                                       read_table(spark, root, "loaded_launches"))


def approx_heavy_cores_job(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    return approx_heavy_cores(read_table(spark, root, "loaded_cores"), share)
