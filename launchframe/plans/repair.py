"""Repair of the warehouse from the staged objects, whatever was loaded before and how often.

Each launch is taken from the newest run that staged it soundly, its cores likewise. What no run has staged
soundly keeps its loaded rows. Records that cannot be used are set aside one by one, with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.functions.cells import fits_type
from launchframe.plans.load import bound_cells, catalogue_columns, cell_named, typed_rows
from launchframe.session import materialize, new_work_dir
from launchframe.sources.published import publish, read_published
from launchframe.sources.staged import cells, header_width, staged_records
from launchframe.sources.tables import read_table


def judged_records(staged: DataFrame, columns: list[tuple[str, str]], time_formats: Sequence[str] = ()) -> DataFrame:
    """The cells of all staged records with the ``reason`` why one is not sound; null if it is.

    A header that differs from ``columns`` spoils its whole object, anything else only the record.
    """
    width = header_width(staged)
    unquoted = F.regexp_replace("text", '"[^"]*"', "")
    records = staged_records(staged).withColumn("n_fields", F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1)
    expected = F.array(*(F.lit(name) for name in sorted(name for name, _ in columns)))
    found = [(F.get("cells", F.lit(i)), name, kind) for i, (name, kind) in enumerate(columns)]
    misfits = [F.when(cell.isNotNull() & ~fits_type(cell, F.lit(kind), time_formats), F.lit(f"{name} is no {kind}")) for cell, name, kind in found]
    reason = F.coalesce(F.when(F.array_sort("header") != expected, "columns differ from the warehouse"),
                        F.when(F.col("n_fields") != F.size("header"), "fields differ from the header"),
                        F.when(cell_named("launch_id").isNull(), "no launch_id"), *misfits)
    return bound_cells(cells(staged, width, records), columns).withColumn("reason", reason).drop("cells")


def repaired(records: DataFrame, columns: list[tuple[str, str]], loaded: DataFrame) -> DataFrame:
    """``run_date``, null for rows kept from ``loaded``, and the table's columns; equal rows count once.

    ``records`` are the soundly staged rows with their ``run_date``.
    """
    newest = records.groupBy("launch_id").agg(F.max("run_date").alias("run_date"))
    kept = loaded.join(newest, "launch_id", "left_anti").distinct().withColumn("run_date", F.lit(None).cast("date"))
    return records.distinct().join(newest, ["launch_id", "run_date"], "left_semi").unionByName(kept).select("run_date", *(name for name, _ in columns))


def repair_warehouse(staged: DataFrame, warehouse_columns: DataFrame, loaded: dict[str, DataFrame], root: str,
                     time_formats: Sequence[str] = ()) -> DataFrame:
    """Publish repaired ``launches`` and ``cores`` under ``root``, both or neither, and return the launches.

    ``rejected_launches`` and ``rejected_cores`` hold the records set aside: object, record number, cells and reason.
    Running it again on its own result changes nothing. Times are ISO-8601 or in one of ``time_formats``.
    """
    tables = {}
    for table, rows in loaded.items():
        columns = catalogue_columns(warehouse_columns, table)
        judged = judged_records(staged.where(F.col("table_name") == table), columns, time_formats)
        # Only records set aside keep their text cells; those of sound records would be most of what is written here.
        rejected = F.when(F.col("reason").isNotNull(), F.struct("object_key", "record_no", "header", "fields", "reason"))
        records = materialize(typed_rows(judged.withColumn("_rejected", rejected), columns, time_formats, keep=("run_date", "_rejected")), "judged_records")
        tables[table] = repaired(records.where("_rejected is null").drop("_rejected"), columns, rows)
        tables[f"rejected_{table}"] = records.where("_rejected is not null").select("run_date", "_rejected.*")
    publish(tables, root, lambda written: None)
    return read_published(staged.sparkSession, root, "launches")


def warehouse_repair_job(spark: SparkSession, root: str) -> DataFrame:
    loaded = {t: read_table(spark, root, f"loaded_{t}") for t in ("launches", "cores")}
    return repair_warehouse(read_table(spark, root, "staged_csv"), read_table(spark, root, "warehouse_columns"), loaded, new_work_dir(spark, "repaired"))
