"""Child tables of the launch feed that carry every nested field found in it.

No schema is declared. Each body is read once into Spark's ``VARIANT`` type, every child row keeps its
fields as (name, text) pairs, and one count over the pairs tells which columns each table needs. A field
that the feed gains tomorrow becomes a column without any change here.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.plans.feed import distinct_deliveries, is_json_object
from launchframe.session import new_work_dir
from launchframe.sources.tables import read_table

OPEN_TABLES = ("fairings", "links", "cores", "failures")
_OBJECT = "map<string,variant>"
_FIELDS = "array<struct<name:string,value:string>>"


def _object(value: Column) -> Column:
    """The fields of a JSON object; null for anything else."""
    return F.try_variant_get(value, "$", _OBJECT)


def _fields(fields: Column, name=lambda key: key) -> Column:
    """The fields that are not null, as ``name`` and ``value``; deeper values stay whole, as JSON text."""
    pairs = F.transform(F.map_entries(fields), lambda f: F.struct(name(f.key).alias("name"), f.value.cast("string").alias("value")))
    return F.filter(pairs, lambda f: f.value.isNotNull())


def _link_fields(links: Column) -> Column:
    """Fields one level down as ``key_subkey``; a ``key`` that holds no object becomes ``key_key``."""
    return F.flatten(F.transform(F.map_entries(links), lambda f: F.coalesce(
        _fields(_object(f.value), lambda key: F.concat(f.key, F.lit("_"), key)),
        _fields(F.create_map(F.concat(f.key, F.lit("_"), f.key), f.value)))))


def open_rows(feed: DataFrame) -> DataFrame:
    """``table_name``, ``launch_id`` and ``fields`` of every child row of every version in the feed.

    A version is a distinct delivery whose body is one JSON object with an id. There is a row for each
    fairings object with any key, each links object, each core with a ``core`` and each failure. Bodies
    that repeat a key within one object are ambiguous and are left out.
    """
    bodies = distinct_deliveries(feed.select("delivery_id", "body")).where(is_json_object("body"))
    doc = F.try_parse_json("body")
    parsed = bodies.select(F.try_variant_get(doc, "$.id", "string").alias("launch_id"),
                           *(F.try_variant_get(doc, f"$.{t}", _OBJECT).alias(t) for t in ("fairings", "links")),
                           *(F.try_variant_get(doc, f"$.{t}", "array<variant>").alias(t) for t in ("cores", "failures")))
    none = F.array().cast(_FIELDS)
    rows = {
        "fairings": F.when(F.cardinality("fairings") > 0, F.array(_fields(F.col("fairings")))),
        "links": F.when(F.col("links").isNotNull(), F.array(_link_fields(F.col("links")))),
        "cores": F.filter(F.transform("cores", lambda c: F.coalesce(_fields(_object(c)), none)),
                          lambda fields: F.exists(fields, lambda f: f["name"] == "core")),
        "failures": F.transform("failures", lambda f: F.coalesce(_fields(_object(f)), none)),
    }

    def tagged(table: str, found: Column) -> Column:
        named = F.transform(found, lambda fields: F.struct(F.lit(table).alias("table_name"), fields.alias("fields")))
        return F.coalesce(named, F.array().cast(f"array<struct<table_name:string,fields:{_FIELDS}>>"))

    return (parsed.where(F.col("launch_id").isNotNull())
            .select("launch_id", F.explode(F.concat(*(tagged(t, found) for t, found in rows.items()))).alias("row")).select("row.table_name", "launch_id", "row.fields"))


@contextmanager
def exact_column_names(spark: SparkSession) -> Iterator[None]:
    """Tell column names apart by case, since two fields may differ in nothing else."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def normalize_open_fields(feed: DataFrame, root: str) -> DataFrame:
    """Write the four tables under ``root``, each with a text column for every field found in it.

    Returns ``(table_name, column_name, row_count, filled)``, a row for each column written. ``launch_id``
    is the version's id, also where a nested field has that name. The driver only sees column names.
    """
    spark, staged = feed.sparkSession, new_work_dir(feed.sparkSession, "open_rows")
    open_rows(feed).write.partitionBy("table_name").parquet(staged)  # the one parse that all tables share
    rows = spark.read.schema(f"launch_id string, fields {_FIELDS}, table_name string").parquet(staged)
    names = F.array_distinct(F.concat(F.array(F.lit("launch_id")), F.col("fields")["name"]))
    found = (rows.select("table_name", F.explode(names).alias("column_name"))
             .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("filled")).orderBy("table_name", "column_name").collect())
    sizes = {r.table_name: r.filled for r in found if r.column_name == "launch_id"}
    with exact_column_names(spark):
        for table in OPEN_TABLES:
            columns = [r.column_name for r in found if r.table_name == table and r.column_name != "launch_id"]
            value = lambda c: F.get(F.filter("fields", lambda f: f["name"] == c), F.lit(0))["value"].alias(c)
            rows.where(F.col("table_name") == table).select("launch_id", *map(value, columns)).write.mode("overwrite").parquet(f"{root}/{table}")
    report = [(r.table_name, r.column_name, sizes[r.table_name], r.filled) for r in found]
    return spark.createDataFrame(report, "table_name string, column_name string, row_count bigint, filled bigint")


def normalize_open_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_open_fields(read_table(spark, root, "launch_feed"), new_work_dir(spark, "open_fields"))
