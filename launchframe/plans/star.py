"""A star schema for reporting: one fact per launch, its dimensions, and bridges to cores and payloads.

A launch may stand in several documents. All of them are reduced to one row per launch by a partial minimum and
maximum, which are equal exactly when the documents agree, so repeated documents cost no memory and change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.functions.columns import parse_utc_instant, utc_instant_sql
from launchframe.operators.quality import duplicate_keys, gate, orphans, union_all
from launchframe.plans.analysis import keyed_docs
from launchframe.session import materialize, new_work_dir
from launchframe.sources.published import publish, read_published
from launchframe.sources.tables import read_table

#: Key columns of the fact and bridge tables, each with the dimension that describes it.
KEYS = [("launches", "launch_date", "dates"), ("launches", "launchpad", "sites"), ("launches", "rocket", "rockets"),
        ("launch_cores", "core", "cores"), ("launch_payloads", "payload_id", "payloads"),
        ("launch_cores", "launch_id", "launches"), ("launch_payloads", "launch_id", "launches")]


def _different(values: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(values, F.array().cast("array<string>")), lambda v: v.isNotNull())))


def settled_launches(docs: DataFrame) -> DataFrame:
    """One row per launch: ``fact``, its ``cores`` and ``payloads``, and whether its documents ``agree``.

    Where any document says that the launch is no longer upcoming, only such documents count. Documents with equal
    facts agree; cores and payloads are then those of one of them.
    """
    cores, payloads = _different(F.col("cores.core")), _different(F.col("payloads"))
    fact = F.struct(F.to_date(parse_utc_instant("date_utc")).alias("launch_date"), "launchpad", "rocket", "success",
                    F.size(cores).cast("bigint").alias("core_count"), F.size(payloads).cast("bigint").alias("payload_count"),
                    F.coalesce(F.array_size("failures"), F.lit(0)).cast("bigint").alias("failure_count"))
    row, flown = F.struct(fact.alias("fact"), cores.alias("cores"), payloads.alias("payloads")), F.coalesce(~F.col("upcoming"), F.lit(False))
    ends = [pick(F.when(counts, F.col("row"))) for counts in (F.col("flown"), ~F.col("flown")) for pick in (F.min, F.max)]
    found = keyed_docs(docs).select("id", row.alias("row"), flown.alias("flown")).groupBy(F.col("id").alias("launch_id")).agg(
        F.coalesce(ends[0], ends[2]).alias("least"), F.coalesce(ends[1], ends[3]).alias("most"))
    return found.select("launch_id", "most.*", F.col("least.fact").eqNullSafe(F.col("most.fact")).alias("agree"))


def star_schema(docs: DataFrame, pads: DataFrame, rockets: DataFrame) -> dict[str, DataFrame]:
    """The fact table ``launches``, five dimensions, two bridges, and ``set_aside`` with the documents that disagree."""
    settled = materialize(settled_launches(docs), "settled_launches")
    good = settled.where("agree")
    launches = good.select("launch_id", "fact.*")
    cores = good.select("launch_id", F.explode("cores").alias("core"))
    payloads = good.select("launch_id", F.explode("payloads").alias("payload_id"))
    day = F.col("launch_date")
    used = lambda table, key: table.select(key).where(F.col(key).isNotNull()).distinct()
    return {
        "launches": launches, "launch_cores": cores, "launch_payloads": payloads,
        "dates": used(launches, "launch_date").select(day, F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"), F.weekday(day).alias("weekday")),
        "sites": used(launches, "launchpad").join(pads.select(F.col("pad_id").alias("launchpad"), "name", "locality", "region"), "launchpad", "left"),
        "rockets": used(launches, "rocket").join(rockets.select(F.col("rocket_id").alias("rocket"), "name", "type", "active"), "rocket", "left"),
        "cores": cores.groupBy("core").agg(F.count(F.lit(1)).alias("launches")),
        "payloads": payloads.groupBy("payload_id").agg(F.count(F.lit(1)).alias("launches")),
        "set_aside": docs.join(settled.where("not agree").select(F.col("launch_id").alias("id")), "id", "left_semi"),
    }


def star_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """``(key, failures)``: keys that their dimension lacks or holds more than once."""
    count = F.count(F.lit(1)).alias("failures")
    return union_all([part.agg(count).select(F.lit(f"{table}.{key}: {what}").alias("key"), "failures")
                      for table, key, of in KEYS
                      for what, part in [("missing", orphans(tables[table], tables[of], key)), ("repeated", duplicate_keys(tables[of], key))]])


def publish_star_schema(docs: DataFrame, pads: DataFrame, rockets: DataFrame, root: str) -> DataFrame:
    """Publish all tables together under ``root`` once every key occurs exactly once in its dimension; returns the facts."""
    publish(star_schema(docs, pads, rockets), root, lambda written: gate(star_checks(written), F.col("failures") > 0, "star schema"))
    return read_published(docs.sparkSession, root, "launches")


def launch_star_schema_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_star_schema(*(read_table(spark, root, t) for t in ("launch_docs", "pads", "rockets")), new_work_dir(spark, "star_schema"))


# Expected-result SQL (DuckDB) --------------------------------------------------------------------------

LAUNCH_STAR_SCHEMA_SQL = f"""
WITH facts AS (SELECT DISTINCT id AS launch_id, CAST({utc_instant_sql('date_utc')} AS DATE) AS launch_date, launchpad, rocket, success,
                      coalesce(len(list_distinct(list_filter(list_transform(cores, lambda c: c.core), lambda c: c IS NOT NULL))), 0)::BIGINT AS core_count,
                      coalesce(len(list_distinct(list_filter(payloads, lambda p: p IS NOT NULL))), 0)::BIGINT AS payload_count,
                      coalesce(len(failures), 0)::BIGINT AS failure_count
               FROM launch_docs d
               WHERE id IS NOT NULL AND (upcoming = false OR id NOT IN (SELECT id FROM launch_docs WHERE upcoming = false AND id IS NOT NULL)))
SELECT * FROM facts WHERE launch_id IN (SELECT launch_id FROM facts GROUP BY launch_id HAVING count(*) = 1)
"""
