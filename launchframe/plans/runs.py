"""The daily runs one by one: did each run's rows arrive, and which column types do its objects need?

A total over all runs can look right while one run is missing and another was loaded twice. Here every run is
held against the warehouse by its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.functions.cells import fits_type, parse_time
from launchframe.operators.quality import gate, union_all
from launchframe.plans.load import cell_named
from launchframe.session import new_work_dir
from launchframe.sources.staged import cells, header_width, headers, staged_records
from launchframe.sources.tables import read_table

#: What identifies a row of each loaded table.
ROW_KEYS = {"launches": ("launch_id",), "cores": ("core", "launch_id")}
#: Column types from the narrowest to the widest; text takes whatever fits none of them.
TYPES = ("boolean", "integer", "bigint", "double precision", "timestamp without time zone")
_DOUBLE_TEXT = r"^[+-]?\d+(\.\d+)?\z"


def _counted(rows: DataFrame, table: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """How often each key of ``table`` occurs; ``key`` is null where any part of it is."""
    parts = [F.col(c) for c in ROW_KEYS[table]]
    whole = F.when(~F.exists(F.array(*parts), lambda part: part.isNull()), F.array(*parts))
    return rows.groupBy(*by, F.lit(table).alias("table_name"), whole.alias("key")).agg(F.count(F.lit(1)).alias(name))


def load_audit_by_run(staged: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """Per run and table: staged rows, rows missing in the warehouse, rows there too often, and ``passed``.

    For each key of a run, its staged records are compared with the loaded rows of that key. Shortfalls and
    excesses are summed apart, so they cannot cancel out. A record without a whole key is missing. Keys
    staged by several runs count in each. A run whose objects hold no records passes.
    """
    staged = staged.where(F.col("table_name").isin(*loaded))
    parsed = cells(staged)
    keys = union_all([_counted(parsed.where(F.col("table_name") == t).select("run_date", *(cell_named(c).alias(c) for c in ROW_KEYS[t])), t, "staged", ["run_date"])
                      for t in loaded])
    present = union_all([_counted(rows, t, "loaded") for t, rows in loaded.items()]).where(F.col("key").isNotNull())
    over = F.coalesce("loaded", F.lit(0)) - F.col("staged")
    sums = keys.join(present, ["table_name", "key"], "left").groupBy("run_date", "table_name").agg(
        F.sum("staged").alias("staged_rows"), F.sum(F.greatest(-over, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(over, F.lit(0))).alias("surplus_rows"))
    counted = staged.select("run_date", "table_name").distinct().join(sums, ["run_date", "table_name"], "left").fillna(0)
    return counted.withColumn("passed", (F.col("missing_rows") == 0) & (F.col("surplus_rows") == 0))


def check_load_by_run(staged: DataFrame, loaded: dict[str, DataFrame], report_path: str) -> DataFrame:
    """The audit, written to ``report_path`` first; then the daily run fails if any of its runs did not pass."""
    load_audit_by_run(staged, loaded).write.mode("overwrite").parquet(report_path)
    report = staged.sparkSession.read.parquet(report_path)
    return gate(report, ~F.col("passed"), f"loads by run (report in {report_path})")


def _fits(cell: Column, data_type: str, time_formats: Sequence[str]) -> Column:
    if data_type == "double precision":
        return cell.rlike(_DOUBLE_TEXT)
    if data_type.startswith("timestamp"):
        return parse_time(cell, time_formats).isNotNull()
    return fits_type(cell, F.lit(data_type))


def staged_types_by_run(staged: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Per run, table and header name: the narrowest type that all its cells fit, and how large they are.

    Cells are null when empty or ``\\N``. Each cell says which of ``TYPES`` it fits, and a column fits what all
    of its cells fit, so partial results of any number of objects merge. Times are ISO-8601 or in one of
    ``time_formats`` (Spark's datetime patterns). A column without any cell is text.
    """
    width, records = header_width(staged), staged_records(staged)
    named = F.explode(F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("cell"))).alias("c")
    found = cells(staged, width, records).select("run_date", "table_name", named).select("run_date", "table_name", "c.column_name", "c.cell")
    names = headers(staged, records, width).select("run_date", "table_name", F.explode("header").alias("column_name"), F.lit(None).cast("string").alias("cell"))
    fits = [F.bool_and(F.when(F.col("cell").isNotNull(), _fits(F.col("cell"), t, time_formats))).alias(t) for t in TYPES]
    columns = found.where("column_name is not null").unionByName(names).groupBy("run_date", "table_name", "column_name").agg(
        F.count("cell").alias("filled"), F.max(F.octet_length("cell")).cast("bigint").alias("max_bytes"), *fits)
    narrowest = F.coalesce(*(F.when(F.col(f"`{t}`"), F.lit(t)) for t in TYPES), F.lit("character varying"))
    return columns.select("run_date", "table_name", "column_name", narrowest.alias("data_type"), "filled", "max_bytes")


# Jobs over a folder of tables --------------------------------------------------------------------

def _loaded(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, f"loaded_{t}") for t in ROW_KEYS}


def load_audit_by_run_job(spark: SparkSession, root: str) -> DataFrame:
    return load_audit_by_run(read_table(spark, root, "staged_csv"), _loaded(spark, root))


def check_load_by_run_job(spark: SparkSession, root: str) -> DataFrame:
    """The audit as a gate; its report stays under the shared folder when the gate fails."""
    return check_load_by_run(read_table(spark, root, "staged_csv"), _loaded(spark, root), new_work_dir(spark, "load_audit"))


def staged_types_by_run_job(spark: SparkSession, root: str) -> DataFrame:
    return staged_types_by_run(read_table(spark, root, "staged_csv"))
