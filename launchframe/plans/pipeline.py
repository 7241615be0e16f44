"""The daily batch and the publishing jobs around it.

``daily_launch_load`` runs the whole day: archive the raw documents, normalise them from one parse,
stage the seven tables as headed CSV, validate and append launches and cores to the warehouse, and
check the load. Each step only reads what the previous step wrote, so a failed run can be retried
from its inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.functions.cells import fits_type, spark_type, typed_cell
from launchframe.operators.quality import QualityCheckFailed
from launchframe.plans.load import catalogue_columns
from launchframe.plans.tables import normalize
from launchframe.schemas import LAUNCH_DOC_DDL, TABLE_NAMES
from launchframe.session import new_work_dir
from launchframe.sources.files import (
    read_csv_typed,
    read_json_documents,
    read_manifest,
    read_snapshot,
    snapshot_folder,
    snapshot_dates,
    write_csv,
    write_json_archive,
    write_snapshot,
    write_table_set,
)
from launchframe.sources.staged import CSV_OPTIONS
from launchframe.sources.tables import read_table

LOADED_TABLES = ("launches", "cores")


def sink_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as processed-zone CSV and return it read back with the same types."""
    write_csv(df, path)
    return read_csv_typed(df.sparkSession, path, df.schema)


def sink_raw_json(docs: DataFrame, path: str) -> DataFrame:
    """Archive the documents (replacing any earlier archive) and return them read back."""
    write_json_archive(docs, path)
    return read_json_documents(docs.sparkSession, path, LAUNCH_DOC_DDL)


def sink_table_set(docs: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Publish the seven tables under ``root`` (one folder each, replaced) and read a manifest back.

    Each table reads only its own columns of the documents, so together they read the documents once.
    """
    return read_manifest(docs.sparkSession, write_table_set(normalize(docs), root, fmt), fmt)


def sink_daily_snapshot(docs: DataFrame, root: str, run_date: dt.date) -> None:
    """Write the seven tables under ``run_date``, replacing that date only; each reads its own columns."""
    write_snapshot(normalize(docs), root, run_date)


def snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(run_date, table_name, row_count)`` for every run date found under ``root`` and every table.

    A table whose folder for a date is empty still reports 0 for that date.
    """
    snaps = {t: read_snapshot(spark, root, t) for t in TABLE_NAMES}
    dates = spark.createDataFrame([(d,) for d in snapshot_dates(spark, root, TABLE_NAMES)], "run_date date")
    parts = []
    for t, df in snaps.items():
        counts = df.groupBy("run_date").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        parts.append(dates.join(counts, "run_date", "left")
                     .select("run_date", F.lit(t).alias("table_name"),
                             F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stage_check(staged: DataFrame, columns: list[tuple[str, str]], table: str) -> None:
    """Fail unless the staged header names equal the catalogue's and every cell fits its type."""
    expected = {c for c, _ in columns}
    got = set(staged.columns)
    if got != expected:
        raise QualityCheckFailed(f"{table}: staged columns differ from the warehouse: "
                                 f"missing {sorted(expected - got)}, extra {sorted(got - expected)}")
    bad = staged.agg(*[F.count_if(F.col(c).isNotNull() & ~fits_type(F.col(c), F.lit(t))).alias(c)
                       for c, t in columns]).first().asDict()
    failing = {c: n for c, n in bad.items() if n}
    if failing:
        raise QualityCheckFailed(f"{table}: values that do not fit their warehouse type: {failing}")


def daily_launch_load(docs: DataFrame, warehouse_columns: DataFrame, raw_path: str, zone_root: str,
                      warehouse_root: str, run_date: dt.date) -> DataFrame:
    """One daily run. Returns ``(table_name, staged_rows, loaded_rows)`` for the seven tables.

    Steps, each failing the run on error:
      1. archive the documents unchanged as JSON Lines (replacing the day's archive);
      2. parse the archive once under the declared schema and build the seven tables;
      3. stage each table as headed CSV under ``processed/run_date=D/<table>_data``;
      4. check launches and cores: column names against the catalogue, every value against its type;
      5. add both to the warehouse, under ``run_date``, only after both passed;
      6. check staged against loaded row counts.

    A day that is run again replaces its own rows, so a failed run can be retried and corrected rows arrive.
    """
    spark = docs.sparkSession
    write_json_archive(docs, raw_path)
    parsed = read_json_documents(spark, raw_path, docs.schema).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stage_root = f"{zone_root.rstrip('/')}/processed/run_date={run_date.isoformat()}"
        paths = {}
        for name, table in normalize(parsed).items():
            paths[name] = f"{stage_root}/{name}_data"
            write_csv(table, paths[name])
    finally:
        parsed.unpersist()

    staged_counts = {r.table_name: r.row_count for r in read_manifest(spark, paths, "csv").collect()}
    typed = {}
    for t in LOADED_TABLES:
        columns = catalogue_columns(warehouse_columns, t)
        staged = (spark.read.options(**CSV_OPTIONS).option("header", True).option("multiLine", True)
                  .option("inferSchema", False).csv(paths[t]))
        staged = staged.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in staged.columns])
        _stage_check(staged, columns, t)
        typed[t] = staged.select(*[typed_cell(F.col(c), d).cast(spark_type(d)).alias(c) for c, d in columns])
    days = {t: snapshot_folder(warehouse_root, t, run_date) for t in LOADED_TABLES}
    for t in LOADED_TABLES:
        typed[t].write.mode("overwrite").parquet(days[t])

    loaded = {t: spark.read.parquet(days[t]).count() for t in LOADED_TABLES}
    for t in LOADED_TABLES:
        if loaded[t] != staged_counts[t]:
            raise QualityCheckFailed(f"{t}: staged {staged_counts[t]} rows but the warehouse holds {loaded[t]} "
                                     f"for {run_date}")
    rows = [(t, int(staged_counts[t]), loaded.get(t)) for t in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, staged_rows bigint, loaded_rows bigint")


# Jobs over a folder of tables --------------------------------------------------------------------

def sink_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return sink_csv(read_table(spark, root, "loaded_launches"), new_work_dir(spark, "launches_csv"))


def sink_raw_json_job(spark: SparkSession, root: str) -> DataFrame:
    return sink_raw_json(read_table(spark, root, "launch_docs"), new_work_dir(spark, "raw"))


def sink_table_set_job(spark: SparkSession, root: str) -> DataFrame:
    return sink_table_set(read_table(spark, root, "launch_docs"), new_work_dir(spark, "processed"))


def sink_daily_snapshot_job(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 12, 1),
                            second: dt.date = dt.date(2026, 12, 2)) -> DataFrame:
    """Runs ``first``, ``first`` again, then ``second``; returns the counts read back from disk."""
    docs = read_table(spark, root, "launch_docs")
    out = new_work_dir(spark, "snapshots")
    for day in (first, first, second):
        sink_daily_snapshot(docs, out, day)
    return snapshot_counts(spark, out)


def scan_partitioned_job(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 12, 1),
                         other: dt.date = dt.date(2026, 12, 2)) -> DataFrame:
    """Writes snapshots for two dates, then reads only ``day``'s launches folder."""
    docs = read_table(spark, root, "launch_docs")
    out = new_work_dir(spark, "snapshots")
    for d in (day, other):
        sink_daily_snapshot(docs, out, d)
    return read_snapshot(spark, out, "launches", day)


def daily_launch_load_job(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """One run into an empty processed zone and an empty warehouse under the shared folder."""
    work = new_work_dir(spark, "daily_load")
    return daily_launch_load(read_table(spark, root, "launch_docs"), read_table(spark, root, "warehouse_columns"),
                             f"{work}/raw/launches", f"{work}/zone", f"{work}/warehouse",
                             run_date or dt.datetime.now(dt.timezone.utc).date())
