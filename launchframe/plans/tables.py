"""The seven normalised tables built from launch documents.

Every builder is a map-only ``select``/``explode`` over the documents: no shuffle, and Catalyst prunes
the Parquet scan down to the fields each table needs (nested fields included).

Cleaning is minimal on purpose: rows with a null key are dropped, nothing is deduplicated, so a
repeated document appears in every table again and the quality checks can report it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.operators.metrics import count_rows
from launchframe.operators.nested import (
    array_to_child,
    drop_null_keys,
    flatten_structs,
    one_level_columns,
    struct_columns,
    struct_one_level,
    struct_to_child,
)
from launchframe.schemas import LAUNCH_COLUMNS, TABLE_NAMES
from launchframe.session import new_work_dir
from launchframe.sources.tables import read_table


def launches_table(docs: DataFrame) -> DataFrame:
    """One row per document with an id: the 18 launch columns, ``id`` renamed ``launch_id``."""
    return drop_null_keys(docs, "id").select(*_launch_columns())


def _launch_columns() -> list[Column]:
    return [F.col("id").alias("launch_id"), *[F.col(c) for c in LAUNCH_COLUMNS[1:]]]


def details_table(docs: DataFrame) -> DataFrame:
    """Free-text details in their own table; null, empty and padded text kept as they are."""
    return drop_null_keys(docs, "id").select(F.col("id").alias("launch_id"), "details")


def cores_table(docs: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per cores element with a non-null core, every element field, then launch_id.

    With ``fields`` (which must include ``core``) only those element fields are read and produced.
    """
    return (array_to_child(drop_null_keys(docs, "id"), "cores", "id", "launch_id", fields=fields)
            .where(F.col("core").isNotNull()))


def fairings_table(docs: DataFrame) -> DataFrame:
    """One row per non-null fairings object; the ship list becomes comma-joined text."""
    return struct_to_child(drop_null_keys(docs, "id"), "fairings", "id", "launch_id", text_arrays=True)


def links_table(docs: DataFrame) -> DataFrame:
    """Links flattened one level to ``key_subkey`` columns (a scalar ``k`` becomes ``k_k``)."""
    return struct_one_level(drop_null_keys(docs, "id"), "links", "id", "launch_id")


def failures_table(docs: DataFrame) -> DataFrame:
    """One row per failures element, with no filter on the element."""
    return array_to_child(drop_null_keys(docs, "id"), "failures", "id", "launch_id")


def payloads_table(docs: DataFrame) -> DataFrame:
    """Launch-to-payload bridge: one row per non-null payload id, repeats kept.

    Cleaned on ``payload_id`` alone, so documents with a null id still give rows.
    """
    return (docs.select(F.col("id").alias("launch_id"), F.explode("payloads").alias("payload_id"))
            .where(F.col("payload_id").isNotNull()))


def cores_outer(docs: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Cores for analysis: keeps null cores and launches without cores; ``core`` becomes ``core_id``.

    With ``fields`` only those element fields are read and produced.
    """
    out = array_to_child(drop_null_keys(docs, "id"), "cores", "id", "id", outer=True, fields=fields)
    fields = [c for c in out.columns if c != "id"]
    return out.select("id", *[F.col(c).alias("core_id" if c == "core" else c) for c in fields])


BUILDERS = {
    "launches": launches_table,
    "details": details_table,
    "cores": cores_table,
    "fairings": fairings_table,
    "links": links_table,
    "failures": failures_table,
    "payloads": payloads_table,
}


def normalize(docs: DataFrame) -> dict[str, DataFrame]:
    """The seven tables from one parsed document DataFrame, in publishing order."""
    return {name: BUILDERS[name](docs) for name in TABLE_NAMES}


def row_count_manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, computed in a single job."""
    parts = [count_rows(df).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def all_rows(docs: DataFrame) -> DataFrame:
    """The rows of all seven tables from one read of the documents.

    Each row has its ``table_name`` and one struct column per table, of which only its own is filled. The
    columns come from the same functions as those of the single tables.
    """
    keyed, key = F.col("id").isNotNull(), F.col("id").alias("launch_id")

    def one(present: Column, *columns: Column) -> Column:
        return F.when(present, F.array(F.struct(*columns)))

    def elements(name: str, kept: Column) -> Column:
        return F.transform(kept, lambda e: F.struct(*struct_columns(e, docs.schema[name].dataType.elementType), key))

    rows = {
        "launches": one(keyed, *_launch_columns()),
        "details": one(keyed, key, F.col("details")),
        "cores": F.when(keyed, elements("cores", F.filter("cores", lambda c: c["core"].isNotNull()))),
        "fairings": one(keyed & F.col("fairings").isNotNull(), *struct_columns(F.col("fairings"), docs.schema["fairings"].dataType, text_arrays=True), key),
        "links": one(keyed & F.col("links").isNotNull(), *one_level_columns(F.col("links"), docs.schema["links"].dataType), key),
        "failures": F.when(keyed, elements("failures", F.col("failures"))),
        "payloads": F.transform(F.filter("payloads", lambda p: p.isNotNull()), lambda p: F.struct(key, p.alias("payload_id"))),
    }
    types = docs.select(*(F.get(found, F.lit(0)).alias(t) for t, found in rows.items())).schema

    def tagged(table: str, found: Column) -> Column:
        row = lambda r: F.struct(F.lit(table).alias("table_name"), *((r if t == table else F.lit(None).cast(types[t].dataType)).alias(t) for t in rows))
        return F.coalesce(F.transform(found, row), F.transform(F.slice(F.array(F.lit(None).cast(types[table].dataType)), 1, 0), row))

    return docs.select(F.inline(F.concat(*(tagged(t, found) for t, found in rows.items()))))


def normalize_all(docs: DataFrame, root: str) -> DataFrame:
    """Write all seven tables under ``root`` in one pass and return ``(table_name, row_count)`` of what was written.

    The documents are read once, however many tables they feed; :func:`read_normalized` reads a table.
    """
    all_rows(docs).write.mode("overwrite").partitionBy("table_name").parquet(root)
    spark = docs.sparkSession
    written = spark.read.schema("table_name string").parquet(root).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(t,) for t in TABLE_NAMES], "table_name string")
    return names.join(written, "table_name", "left").fillna(0)


def read_normalized(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One of the tables that :func:`normalize_all` wrote; only its own folder and columns are read."""
    return spark.read.parquet(root).where(F.col("table_name") == table).select(f"{table}.*")


# Jobs over a folder of tables --------------------------------------------------------------------

def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "launch_docs")


def launches_table_job(spark: SparkSession, root: str) -> DataFrame:
    return launches_table(_docs(spark, root))


def details_table_job(spark: SparkSession, root: str) -> DataFrame:
    return details_table(_docs(spark, root))


def cores_table_job(spark: SparkSession, root: str) -> DataFrame:
    return cores_table(_docs(spark, root))


def fairings_table_job(spark: SparkSession, root: str) -> DataFrame:
    return fairings_table(_docs(spark, root))


def links_table_job(spark: SparkSession, root: str) -> DataFrame:
    return links_table(_docs(spark, root))


def failures_table_job(spark: SparkSession, root: str) -> DataFrame:
    return failures_table(_docs(spark, root))


def payloads_table_job(spark: SparkSession, root: str) -> DataFrame:
    return payloads_table(_docs(spark, root))


def cores_outer_job(spark: SparkSession, root: str) -> DataFrame:
    return cores_outer(_docs(spark, root))


def drop_null_keys_job(spark: SparkSession, root: str, key: str = "id") -> DataFrame:
    return drop_null_keys(_docs(spark, root), key)


def normalize_all_job(spark: SparkSession, root: str) -> DataFrame:
    """All seven tables in a fresh folder under the shared root, and their row counts."""
    return normalize_all(_docs(spark, root), new_work_dir(spark, "normalized"))


# Expected-result SQL (DuckDB, tables as views under their names) used to test the builders ------------

LAUNCHES_TABLE_SQL = """
SELECT id AS launch_id, name, date_utc, date_unix, date_local, date_precision, flight_number, rocket,
       success, launchpad, static_fire_date_utc, static_fire_date_unix, net, "window", auto_update, tbd,
       launch_library_id, upcoming
FROM launch_docs WHERE id IS NOT NULL
"""

DETAILS_TABLE_SQL = "SELECT id AS launch_id, details FROM launch_docs WHERE id IS NOT NULL"

CORES_TABLE_SQL = """
SELECT c.core AS core, c.flight AS flight, c.gridfins AS gridfins, c.legs AS legs, c.reused AS reused,
       c.landing_attempt AS landing_attempt, c.landing_success AS landing_success,
       c.landing_type AS landing_type, c.landpad AS landpad, id AS launch_id
FROM (SELECT id, unnest(cores) AS c FROM launch_docs WHERE id IS NOT NULL)
WHERE c.core IS NOT NULL
"""

FAIRINGS_TABLE_SQL = """
SELECT fairings.reused AS reused, fairings.recovery_attempt AS recovery_attempt,
       fairings.recovered AS recovered,
       array_to_string(list_filter(fairings.ships, lambda s: s IS NOT NULL), ',') AS ships, id AS launch_id
FROM launch_docs WHERE id IS NOT NULL AND fairings IS NOT NULL
"""

LINKS_TABLE_SQL = """
SELECT links.patch.small AS patch_small, links.patch."large" AS patch_large,
       links.reddit.campaign AS reddit_campaign, links.reddit.launch AS reddit_launch,
       links.webcast AS webcast_webcast, links.article AS article_article,
       links.wikipedia AS wikipedia_wikipedia, id AS launch_id
FROM launch_docs WHERE id IS NOT NULL AND links IS NOT NULL
"""

FAILURES_TABLE_SQL = """
SELECT f."time" AS "time", f.altitude AS altitude, f.reason AS reason, id AS launch_id
FROM (SELECT id, unnest(failures) AS f FROM launch_docs WHERE id IS NOT NULL)
"""

PAYLOADS_TABLE_SQL = """
SELECT id AS launch_id, p AS payload_id
FROM (SELECT id, unnest(payloads) AS p FROM launch_docs) WHERE p IS NOT NULL
"""

CORES_OUTER_SQL = """
SELECT d.id AS id, t.c.core AS core_id, t.c.flight AS flight, t.c.gridfins AS gridfins, t.c.legs AS legs,
       t.c.reused AS reused, t.c.landing_attempt AS landing_attempt, t.c.landing_success AS landing_success,
       t.c.landing_type AS landing_type, t.c.landpad AS landpad
FROM launch_docs d LEFT JOIN LATERAL (SELECT unnest(d.cores) AS c) t ON true
WHERE d.id IS NOT NULL
"""

DROP_NULL_KEYS_SQL = "SELECT * FROM launch_docs WHERE id IS NOT NULL"

NORMALIZE_ALL_SQL = """
SELECT 'launches' AS table_name, count(*)::BIGINT AS row_count FROM launch_docs WHERE id IS NOT NULL
UNION ALL SELECT 'details', count(*)::BIGINT FROM launch_docs WHERE id IS NOT NULL
UNION ALL SELECT 'cores', count(*)::BIGINT
  FROM (SELECT unnest(cores) AS c FROM launch_docs WHERE id IS NOT NULL) WHERE c.core IS NOT NULL
UNION ALL SELECT 'fairings', count(*)::BIGINT FROM launch_docs WHERE id IS NOT NULL AND fairings IS NOT NULL
UNION ALL SELECT 'links', count(*)::BIGINT FROM launch_docs WHERE id IS NOT NULL AND links IS NOT NULL
UNION ALL SELECT 'failures', count(*)::BIGINT
  FROM (SELECT unnest(failures) AS f FROM launch_docs WHERE id IS NOT NULL)
UNION ALL SELECT 'payloads', count(*)::BIGINT
  FROM (SELECT unnest(payloads) AS p FROM launch_docs) WHERE p IS NOT NULL
"""


def flatten_documents_job(spark: SparkSession, root: str, sep: str = ".") -> DataFrame:
    """Every document with its objects flattened to ``parent.child`` columns; arrays stay whole."""
    return flatten_structs(_docs(spark, root), sep)


FLATTEN_STRUCTS_SQL = """
SELECT id, name, date_utc, date_unix, date_local, date_precision, flight_number, rocket, success, launchpad,
       static_fire_date_utc, static_fire_date_unix, net, "window", auto_update, tbd, launch_library_id, upcoming,
       details, fairings.reused AS "fairings.reused", fairings.recovery_attempt AS "fairings.recovery_attempt",
       fairings.recovered AS "fairings.recovered", fairings.ships AS "fairings.ships",
       links.patch.small AS "links.patch.small", links.patch."large" AS "links.patch.large",
       links.reddit.campaign AS "links.reddit.campaign", links.reddit.launch AS "links.reddit.launch",
       links.webcast AS "links.webcast", links.article AS "links.article", links.wikipedia AS "links.wikipedia",
       cores, failures, payloads
FROM launch_docs
"""
