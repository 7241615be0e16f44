"""Staged CSV to warehouse: typed parsing, validated all-or-nothing loads and the load checks.

Inputs are the staged objects (``object_key, table_name, run_date, body``), the warehouse column
catalogue (``table_name, column_name, ordinal_position, data_type, is_nullable``) and the loaded
warehouse tables. Objects bind to the catalogue by header name, never by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from launchframe.functions.cells import fits_type, spark_type, typed_cell
from launchframe.operators.metrics import broadcast_if_small
from launchframe.operators.quality import (
    column_drift,
    duplicate_keys,
    gate,
    null_counts,
    orphans,
    schema_profile,
    union_all,
)
from launchframe.session import materialize, new_work_dir
from launchframe.sources.files import write_csv
from launchframe.sources.staged import CSV_OPTIONS, cells, header_width, headers, staged_records
from launchframe.sources.tables import read_table

REQUIRED_LAUNCH_COLUMNS = ["launch_id", "name", "date_utc"]


def catalogue(warehouse_columns: DataFrame) -> DataFrame:
    """One row per (table, column): repeated catalogue rows are copies."""
    return (warehouse_columns.select("table_name", "column_name", "ordinal_position", "data_type")
            .dropDuplicates(["table_name", "column_name"]))


def catalogue_columns(warehouse_columns: DataFrame, table: str) -> list[tuple[str, str]]:
    """``(column_name, data_type)`` of one table in ordinal order (catalogue metadata, a few rows)."""
    rows = (catalogue(warehouse_columns).where(F.col("table_name") == table)
            .orderBy("ordinal_position").collect())
    return [(r.column_name, r.data_type) for r in rows]


def cell_checks(staged_cells: DataFrame, cat: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """One row per non-header cell bound to a catalogue column, with ``fits``."""
    zipped = staged_cells.select(
        "object_key", "table_name", "run_date", "record_no",
        F.explode(F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("cell"))).alias("z"))
    bound = (zipped.select("object_key", "table_name", "run_date", "record_no", "z.column_name", "z.cell")
             .where(F.col("column_name").isNotNull())
             .join(broadcast_if_small(cat.select("table_name", "column_name", "data_type")),
                   ["table_name", "column_name"], "inner"))
    return bound.select("*", (F.col("cell").isNull() | fits_type(F.col("cell"), F.col("data_type"), time_formats)).alias("fits"))


def type_conformance(staged: DataFrame, warehouse_columns: DataFrame) -> DataFrame:
    """Per catalogue column: non-null staged cells that do not fit its type (0 if none)."""
    cat = catalogue(warehouse_columns)
    bad = (cell_checks(cells(staged), cat).groupBy("table_name", "column_name")
           .agg(F.count_if(~F.col("fits")).cast("bigint").alias("bad_values")))
    return (cat.join(bad, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "data_type",
                    F.coalesce("bad_values", F.lit(0)).cast("bigint").alias("bad_values")))


def object_status(staged: DataFrame, warehouse_columns: DataFrame,
                  staged_cells: DataFrame | None = None, records: DataFrame | None = None,
                  width: int | None = None, time_formats: Sequence[str] = ()) -> DataFrame:
    """Per object: ``records`` (data records) and ``valid`` (header set matches, every cell fits).

    Pass ``staged_cells`` (from :func:`cells`) and ``records`` (from ``staged_records``) when the
    caller already split the objects.
    """
    cat = catalogue(warehouse_columns)
    expected = cat.groupBy("table_name").agg(F.array_sort(F.collect_set("column_name")).alias("_expected"))
    # An object without any text has no header, and so is not valid.
    found = headers(staged, records, width).select("object_key", "header")
    heads = (staged.select("object_key", "table_name", "run_date").join(found, "object_key", "left")
             .join(F.broadcast(expected), "table_name", "left")
             .select("object_key", "table_name", "run_date",
                     F.coalesce(F.array_sort(F.array_distinct("header")) == F.col("_expected"),
                                F.lit(False)).alias("header_ok")))
    staged_cells = staged_cells if staged_cells is not None else cells(staged, width)
    counts = staged_cells.groupBy("object_key").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    bad = (cell_checks(staged_cells, cat, time_formats).groupBy("object_key")
           .agg(F.count_if(~F.col("fits")).cast("bigint").alias("bad_cells")))
    return (heads.join(counts, "object_key", "left").join(bad, "object_key", "left")
            .select("object_key", "table_name", "run_date",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    (F.col("header_ok") & (F.coalesce("bad_cells", F.lit(0)) == 0)).alias("valid")))


def typed_rows(staged_cells: DataFrame, columns: list[tuple[str, str]], time_formats: Sequence[str] = (),
               keep: Sequence[str] = ("object_key", "run_date")) -> DataFrame:
    """Cells bound by header name and converted to the loaded types, after the columns to ``keep``.

    All cells of one type are converted by one expression. With one per column, the code generated for a wide
    table grows too large for the JVM to compile, and interpreting it takes several times as long.
    """
    same_type: dict[str, list[int]] = {}
    for i, (_, dtype) in enumerate(columns):
        same_type.setdefault(spark_type(dtype), []).append(i)
    converted, typed = [], {}
    for target, positions in same_type.items():
        dtype = columns[positions[0]][1]
        found = F.array(*(F.get("cells", F.lit(i)) for i in positions))
        converted.append(F.transform(found, lambda cell: typed_cell(cell, dtype, time_formats).cast(target)).alias(f"_{target}"))
        typed |= {i: F.get(f"_{target}", F.lit(k)) for k, i in enumerate(positions)}
    return (bound_cells(staged_cells, columns).select(*keep, *converted)
            .select(*keep, *(typed[i].alias(name) for i, (name, _) in enumerate(columns))))


def bound_cells(staged_cells: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """``staged_cells`` with ``cells``, each record's cells in the order of ``columns``; null where its header lacks one.

    Names are looked up here once per record, not again in every expression that reads a cell.
    """
    names = F.array(*(F.lit(name) for name, _ in columns)).cast("array<string>")
    return staged_cells.withColumn("cells", F.when(F.col("header") == names, F.col("fields")).otherwise(F.transform(names, cell_named)))


def cell_named(name: str | Column) -> Column:
    """A record's cell under ``name`` in its own object's header; null if that header lacks it."""
    position = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(position > 0, F.try_element_at(F.col("fields"), position))


def scan_csv_typed(staged: DataFrame, warehouse_columns: DataFrame, table: str = "launches",
                   time_formats: Sequence[str] = ()) -> DataFrame:
    """Typed records of the table's staged objects that pass validation; others give no rows.

    Times are ISO-8601 or in one of ``time_formats`` (Spark's datetime patterns).
    """
    objects = staged.where(F.col("table_name") == table)
    records, parsed, width = _parsed_once(objects)
    ok = object_status(objects, warehouse_columns, parsed, records, width, time_formats).where("valid").select("object_key")
    columns = catalogue_columns(warehouse_columns, table)
    good = parsed.join(ok, "object_key", "left_semi")
    return typed_rows(good, columns, time_formats).drop("run_date")


def _parsed_once(staged: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Records, cells and header width of the staged objects from one materialised split, so
    validation and loading read one parse of the objects."""
    width = header_width(staged)
    records = materialize(staged_records(staged), "staged_records")
    return records, cells(staged, width, records=records), width


def load_append(staged: DataFrame, warehouse_columns: DataFrame, warehouse_root: str,
                tables: tuple[str, ...] = ("launches", "cores")) -> DataFrame:
    """Append each run's staged launches and cores to the warehouse, all-or-nothing per run.

    A run loads only when every object of both tables has the catalogue's header set and every cell
    fits its type. Everything is validated before anything is written; accepted runs are then
    appended in one write per table (never replacing), and the appended row counts are checked by
    reading the tables back. Returns ``(run_date, table_name, staged_rows, loaded_rows)``.
    """
    spark = staged.sparkSession
    staged = staged.where(F.col("table_name").isin(*tables))
    records, parsed, width = _parsed_once(staged)
    status = object_status(staged, warehouse_columns, parsed, records, width)
    per_run = (status.groupBy("run_date", "table_name")
               .agg(F.sum("records").cast("bigint").alias("staged_rows"), F.bool_and("valid").alias("valid")))
    runs = per_run.groupBy("run_date").agg(F.bool_and("valid").alias("run_ok"))
    summary = (per_run.join(runs, "run_date")
               .select("run_date", "table_name", "staged_rows",
                       F.when(F.col("run_ok"), F.col("staged_rows")).otherwise(F.lit(0)).cast("bigint")
                       .alias("loaded_rows")))
    summary_rows = summary.collect()          # one row per run and table: small
    runs_seen = {r.run_date for r in summary_rows}
    present = {(r.run_date, r.table_name) for r in summary_rows}
    # A run that staged nothing for one table still reports it, with zero rows.
    summary_rows += [Row(run_date=d, table_name=t, staged_rows=0, loaded_rows=0) for d in sorted(runs_seen) for t in tables if (d, t) not in present]
    accepted = sorted(d for d in runs_seen
                      if all(r.loaded_rows == r.staged_rows for r in summary_rows if r.run_date == d))
    expected = {t: sum(r.loaded_rows for r in summary_rows if r.table_name == t) for t in tables}
    before = {t: count_if_exists(spark, f"{warehouse_root}/{t}") for t in tables}
    if accepted:
        accepted_df = broadcast_if_small(spark.createDataFrame([(d,) for d in accepted], "run_date date"))
        for t in tables:
            rows = typed_rows(parsed.where(F.col("table_name") == t).join(accepted_df, "run_date", "left_semi"),
                              catalogue_columns(warehouse_columns, t))
            rows.drop("object_key", "run_date").write.mode("append").parquet(f"{warehouse_root}/{t}")
    for t in tables:
        after = count_if_exists(spark, f"{warehouse_root}/{t}")
        if after - before[t] != expected[t]:
            raise RuntimeError(f"{t}: appended {after - before[t]} rows, expected {expected[t]}")
    return spark.createDataFrame(summary_rows, summary.schema)


def count_if_exists(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.parquet(path).count()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return 0
        raise


def scan_csv_inferred(staged: DataFrame, work_dir: str, table: str = "launches") -> DataFrame:
    """The table's staged records under every column name in any header, with inferred types.

    Objects may differ in their columns and in the order of them. Each binds by its own header, is
    rewritten under the joint one, and Spark's CSV reader then infers the types. A column that an
    object lacks is null in its records; cells without a column name are left out; without any object
    the result is empty. ``object_key`` comes last.
    """
    spark = staged.sparkSession
    objects = staged.where(F.col("table_name") == table)
    records, parsed, width = _parsed_once(objects)
    named = headers(objects, records, width).select(F.posexplode("header").alias("position", "name"))
    names = [r["name"] for r in named.where(F.col("name") != "").groupBy("name").agg(F.min("position").alias("position"))
             .orderBy("position", "name").collect()]          # column names: a few rows
    write_csv(parsed.select(*[cell_named(n).alias(n) for n in names], "object_key"), work_dir)
    return (spark.read.options(**CSV_OPTIONS).option("header", True).option("inferSchema", True)
            .option("multiLine", True).csv(work_dir))


def row_counts_check(staged: DataFrame, launches: DataFrame, cores: DataFrame,
                     records: DataFrame | None = None) -> DataFrame:
    """Per table: staged records against loaded rows, and whether they are equal."""
    records = records if records is not None else staged_records(staged)
    staged_counts = (records.where(F.col("record_no") > 0).groupBy("table_name")
                     .agg(F.count(F.lit(1)).cast("bigint").alias("staged_rows")))
    loaded = union_all([
        launches.agg(F.count(F.lit(1)).cast("bigint").alias("loaded_rows")).select(F.lit("launches").alias("table_name"), "loaded_rows"),
        cores.agg(F.count(F.lit(1)).cast("bigint").alias("loaded_rows")).select(F.lit("cores").alias("table_name"), "loaded_rows"),
    ])
    return (loaded.join(staged_counts, "table_name", "left")
            .select("table_name", F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
                    "loaded_rows", (F.coalesce("staged_rows", F.lit(0)) == F.col("loaded_rows")).alias("passed")))


def load_report(staged: DataFrame, warehouse_columns: DataFrame, launches: DataFrame,
                cores: DataFrame) -> DataFrame:
    """Every load rule as one row ``(check, table_name, column_name, failures, passed)``.

    Each rule is computed on its own, so cheap rules report even when others fail. The count and
    header rules share one split of the staged objects, whose shuffle Spark reuses.
    """
    records = staged_records(staged)
    counts = row_counts_check(staged, launches, cores, records).select(
        F.lit("row_count").alias("check"), "table_name", F.lit("*").alias("column_name"),
        F.abs(F.col("staged_rows") - F.col("loaded_rows")).cast("bigint").alias("failures"))
    unique = duplicate_keys(launches, "launch_id").agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit("unique").alias("check"), F.lit("launches").alias("table_name"),
        F.lit("launch_id").alias("column_name"), "failures")
    not_null = null_counts(launches, REQUIRED_LAUNCH_COLUMNS).select(
        F.lit("not_null").alias("check"), F.lit("launches").alias("table_name"), "column_name",
        F.col("null_count").alias("failures"))
    rel = orphans(cores, launches, "launch_id").agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit("relationships").alias("check"), F.lit("cores").alias("table_name"),
        F.lit("launch_id").alias("column_name"), "failures")
    drift_rows = column_drift(headers(staged, records), catalogue(warehouse_columns))
    drift = (catalogue(warehouse_columns).select("table_name").distinct()
             .join(drift_rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")), "table_name", "left")
             .select(F.lit("column_drift").alias("check"), "table_name", F.lit("*").alias("column_name"),
                     F.coalesce("n", F.lit(0)).cast("bigint").alias("failures")))
    report = union_all([counts, unique, not_null, rel, drift])
    return report.select("*", (F.col("failures") == 0).alias("passed"))


def check_load(staged: DataFrame, warehouse_columns: DataFrame, launches: DataFrame,
               cores: DataFrame) -> DataFrame:
    """The load report, failing the run when any rule failed."""
    return gate(load_report(staged, warehouse_columns, launches, cores), ~F.col("passed"), "load checks")


def check_row_counts(staged: DataFrame, launches: DataFrame, cores: DataFrame) -> DataFrame:
    """Staged against loaded rows per table; fails the run when they differ."""
    return gate(row_counts_check(staged, launches, cores), ~F.col("passed"), "row counts")


def check_column_drift(staged: DataFrame, warehouse_columns: DataFrame) -> DataFrame:
    """Header against catalogue names per object; fails the run when any name is on one side only."""
    return gate(column_drift(headers(staged), catalogue(warehouse_columns)), F.lit(True), "column drift")


def check_type_conformance(staged: DataFrame, warehouse_columns: DataFrame) -> DataFrame:
    """Values that do not fit their warehouse type; fails the run when any column has one."""
    return gate(type_conformance(staged, warehouse_columns), F.col("bad_values") > 0, "type conformance")


# Jobs over a folder of tables --------------------------------------------------------------------

def _staged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_csv")


def _catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "warehouse_columns")


def dq_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return row_counts_check(_staged(spark, root), read_table(spark, root, "loaded_launches"),
                            read_table(spark, root, "loaded_cores"))


def dq_schema_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return union_all([schema_profile(read_table(spark, root, "loaded_launches"), "launches"),
                      schema_profile(read_table(spark, root, "loaded_cores"), "cores")])


def dq_column_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return column_drift(headers(_staged(spark, root)), catalogue(_catalogue(spark, root)))


def dq_type_conformance_job(spark: SparkSession, root: str) -> DataFrame:
    return type_conformance(_staged(spark, root), _catalogue(spark, root))


def dq_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(read_table(spark, root, "loaded_launches"), "launch_id")


def dq_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    return null_counts(read_table(spark, root, "loaded_launches"), REQUIRED_LAUNCH_COLUMNS)


def dq_relationships_job(spark: SparkSession, root: str) -> DataFrame:
    return orphans(read_table(spark, root, "loaded_cores"), read_table(spark, root, "loaded_launches"), "launch_id")


def dq_report_job(spark: SparkSession, root: str) -> DataFrame:
    return load_report(_staged(spark, root), _catalogue(spark, root),
                       read_table(spark, root, "loaded_launches"), read_table(spark, root, "loaded_cores"))


def check_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The load report; fails the run when any rule failed."""
    return check_load(_staged(spark, root), _catalogue(spark, root),
                      read_table(spark, root, "loaded_launches"), read_table(spark, root, "loaded_cores"))


def check_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return check_row_counts(_staged(spark, root), read_table(spark, root, "loaded_launches"),
                            read_table(spark, root, "loaded_cores"))


def check_column_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return check_column_drift(_staged(spark, root), _catalogue(spark, root))


def check_type_conformance_job(spark: SparkSession, root: str) -> DataFrame:
    return check_type_conformance(_staged(spark, root), _catalogue(spark, root))


def scan_csv_typed_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_csv_typed(_staged(spark, root), _catalogue(spark, root), "launches")


def scan_csv_inferred_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_csv_inferred(_staged(spark, root), new_work_dir(spark, "staged_launches"), "launches")


def load_append_job(spark: SparkSession, root: str) -> DataFrame:
    """Loads every run into a fresh, empty warehouse folder and returns the per-run summary."""
    return load_append(_staged(spark, root), _catalogue(spark, root), new_work_dir(spark, "warehouse"))


# Expected-result SQL (DuckDB) for the checks that need no CSV parsing -------------------------------------

DQ_UNIQUE_SQL = """
SELECT launch_id, count(*)::BIGINT AS row_count FROM loaded_launches
WHERE launch_id IS NOT NULL GROUP BY launch_id HAVING count(*) > 1
"""

DQ_NOT_NULL_SQL = """
SELECT 'launch_id' AS column_name, count(*) FILTER (WHERE launch_id IS NULL)::BIGINT AS null_count FROM loaded_launches
UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL)::BIGINT FROM loaded_launches
UNION ALL SELECT 'date_utc', count(*) FILTER (WHERE date_utc IS NULL)::BIGINT FROM loaded_launches
"""

DQ_RELATIONSHIPS_SQL = """
SELECT * FROM loaded_cores c
WHERE c.launch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_launches l WHERE l.launch_id = c.launch_id)
"""
