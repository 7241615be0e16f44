"""A trusted table of core uses, published from the warehouse only after its own checks.

Repeated loads are removed, and rows that break a load rule go to quarantine with the reason, so every row
that an analysis reads stands for one use of a core on one launch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.operators.quality import duplicate_keys, gate, null_counts, orphans, union_all
from launchframe.session import materialize, new_work_dir
from launchframe.sources.published import publish, read_published
from launchframe.sources.tables import read_table

_LAUNCH = ["launch_name", "date_utc", "success", "rocket_name", "site_name"]
_FACTS = ["core", "launch_id", "flight", "landing_type", "landing_success", *_LAUNCH]


def judged_launches(launches: DataFrame) -> DataFrame:
    """One row per ``launch_id``: its ``launch`` and the ``reason`` why it is not sound, null if it is.

    Equal rows count once. A launch needs a name, a date and no other, differing row under its id.
    """
    row = F.first(F.struct(F.col("name").alias("launch_name"), "date_utc", "success", "rocket", "launchpad")).alias("launch")
    by_id = launches.distinct().groupBy("launch_id").agg(F.count(F.lit(1)).alias("rows"), row)
    reason = (F.when(F.col("launch_id").isNull(), "launch without an id").when(F.col("rows") > 1, "differing rows for one launch")
              .when(F.col("launch.launch_name").isNull(), "launch without a name").when(F.col("launch.date_utc").isNull(), "launch without a date"))
    return by_id.select("launch_id", "launch", reason.alias("reason"))


def core_use_facts(launches: DataFrame, cores: DataFrame, rockets: DataFrame, pads: DataFrame) -> dict[str, DataFrame]:
    """``core_uses``, and the rows left out with their ``reason``: ``rejected_launches`` and ``rejected_cores``."""
    judged = materialize(judged_launches(launches), "judged_launches")
    known = judged.select("launch_id", "launch", F.col("reason").alias("launch_reason"), F.lit(True).alias("found"))
    reason = F.when(F.col("found").isNull(), "core without a launch").when(F.col("launch_reason").isNotNull(), "core of a rejected launch")
    uses = materialize(cores.distinct().join(known, "launch_id", "left").withColumn("reason", reason), "judged_cores")
    names = rockets.select(F.col("rocket_id").alias("rocket"), F.col("name").alias("rocket_name"))
    sites = pads.select(F.col("pad_id").alias("launchpad"), F.col("name").alias("site_name"))
    facts = uses.where("reason is null").select("*", "launch.*").join(names, "rocket", "left").join(sites, "launchpad", "left")
    bad = judged.where("reason is not null").select(F.col("launch_id").alias("bad_id"), "reason")
    rejected = launches.distinct().join(bad, F.col("launch_id").eqNullSafe(F.col("bad_id"))).select(*launches.columns, "reason")
    return {"core_uses": facts.select(*_FACTS), "rejected_launches": rejected,
            "rejected_cores": uses.where("reason is not null").select(*cores.columns, "reason")}


def fact_checks(facts: DataFrame, launches: DataFrame) -> DataFrame:
    """``(check, failures)``: one description per launch, no nulls where a use needs a value, and known launches."""
    described = duplicate_keys(facts.select("launch_id", *_LAUNCH).distinct(), "launch_id")
    nulls = null_counts(facts, ["launch_id", "launch_name", "date_utc"])
    count = F.count(F.lit(1)).cast("bigint").alias("failures")
    return union_all([described.agg(count).select(F.lit("unique launch").alias("check"), "failures"),
                      nulls.select(F.concat(F.lit("not null "), "column_name").alias("check"), F.col("null_count").alias("failures")),
                      orphans(facts, launches, "launch_id").agg(count).select(F.lit("known launch").alias("check"), "failures")])


def publish_core_uses(launches: DataFrame, cores: DataFrame, rockets: DataFrame, pads: DataFrame, root: str) -> DataFrame:
    """Publish the facts under ``root`` and return them as readers see them.

    The rejected rows are published with them. The run fails, and the earlier tables stay, when a check on the
    written facts fails. Loading a run twice changes nothing.
    """
    publish(core_use_facts(launches, cores, rockets, pads), root,
            lambda written: gate(fact_checks(written["core_uses"], launches), F.col("failures") > 0, "core uses"))
    return read_published(launches.sparkSession, root, "core_uses")


def core_use_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The published facts, in a fresh folder under the shared root."""
    return publish_core_uses(*(read_table(spark, root, t) for t in ("loaded_launches", "loaded_cores", "rockets", "pads")),
                             new_work_dir(spark, "core_uses"))


# Expected-result SQL (DuckDB) --------------------------------------------------------------------------

CORE_USE_FACTS_SQL = """
WITH launches AS (SELECT DISTINCT * FROM loaded_launches), cores AS (SELECT DISTINCT * FROM loaded_cores),
     single AS (SELECT launch_id FROM launches GROUP BY launch_id HAVING count(*) = 1)
SELECT c.core, c.launch_id, c.flight, c.landing_type, c.landing_success, l.name AS launch_name, l.date_utc, l.success,
       r.name AS rocket_name, p.name AS site_name
FROM cores c JOIN launches l ON c.launch_id = l.launch_id JOIN single s ON l.launch_id = s.launch_id
LEFT JOIN rockets r ON l.rocket = r.rocket_id LEFT JOIN pads p ON l.launchpad = p.pad_id
WHERE l.name IS NOT NULL AND l.date_utc IS NOT NULL
"""
