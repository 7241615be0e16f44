"""File sinks and their readers: processed-zone CSV, the raw JSON archive, table sets, snapshots.

Writers never funnel data through one task: each partition writes its own file (no
``coalesce(1)``). Folders a job replaces are overwritten as a whole, so a rerun leaves no trace of an
earlier one, even when the new batch is empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchframe.sources.staged import CSV_OPTIONS

# monotonically_increasing_id() counts the rows of a partition in its lower 33 bits.
_ROW_IN_PARTITION = (1 << 33) - 1

# Characters that force a CSV field into quotes: the separator, the quote and line breaks, plus
# leading or trailing white space so readers that trim cannot change the value.
_NEEDS_QUOTES = r'[,"\r\n]|^\s|\s$'


def csv_field(c: Column) -> Column:
    """One CSV field: null is an empty field, '' is ``""``, special values are quoted and doubled."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(text.isNull(), F.lit(""))
            .when((text == "") | text.rlike(_NEEDS_QUOTES), quoted)
            .otherwise(text))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV files in the processed-zone dialect, one file per partition.

    The first row of every partition carries the header line in front of its own, and a table without
    rows is the header alone. Values are never trimmed; arrays are not allowed (flatten first).
    """
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            raise TypeError(f"column {f.name} is {f.dataType.simpleString()}; CSV holds scalars only")
    header = ",".join(_header_name(c) for c in df.columns)
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION)) == 0
    lead = F.when(first, F.lit(header + "\n")).otherwise(F.lit(""))
    line = F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns])
    rows = Observation()
    df.select(F.concat(lead, line).alias("value")).observe(rows, F.count(F.lit(1)).alias("n")).write.mode(mode).text(path)
    if not rows.get["n"]:
        df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1).write.mode(mode).text(path)


def _header_name(name: str) -> str:
    if any(ch in name for ch in ',"\r\n') or name != name.strip():
        return '"' + name.replace('"', '""') + '"'
    return name


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files back into ``schema``; empty text reads back as null.

    Columns are read as text (bound by header name) and cast natively, so the session time zone
    cannot shift timestamps.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.options(**CSV_OPTIONS).option("header", True).option("multiLine", True)
           .option("enforceSchema", False).schema(as_text).csv(path))
    out = []
    for f in schema.fields:
        c = F.nullif(F.col(f.name), F.lit(""))
        if isinstance(f.dataType, T.BooleanType):
            c = F.lower(c) == F.lit("true")
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        out.append(c.alias(f.name))
    return raw.select(*out)


def write_json_archive(docs: DataFrame, path: str) -> None:
    """Archive documents as JSON Lines, replacing the previous copy; nulls are written out."""
    docs.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json_documents(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read archived JSON Lines documents under a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def write_table_set(tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each table to ``<root>/<name>``, replacing earlier contents; returns the folders."""
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if fmt == "csv":
            write_csv(df, path)
        else:
            df.write.mode("overwrite").format(fmt).save(path)
        paths[name] = path
    return paths


def read_manifest(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """``(table_name, row_count)`` read back from each folder."""
    parts = []
    for name, path in paths.items():
        if fmt == "csv":
            df = (spark.read.options(**CSV_OPTIONS).option("header", True).option("multiLine", True).csv(path))
        else:
            df = spark.read.format(fmt).load(path)
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_folder(root: str, table: str, run_date: dt.date) -> str:
    return f"{root.rstrip('/')}/{table}/run_date={run_date.isoformat()}"


def write_snapshot(tables: dict[str, DataFrame], root: str, run_date: dt.date) -> None:
    """Write each table into its own ``run_date=`` folder, replacing that date's folder only.

    The dated folder itself is overwritten (not a dynamic partition overwrite), so an empty batch
    still replaces an earlier non-empty one.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(snapshot_folder(root, name, run_date))


def snapshot_dates(spark: SparkSession, root: str, tables: list[str]) -> list[dt.date]:
    """Run dates that have a folder for any of ``tables``, from the file listing (no data read).

    An empty batch leaves a folder holding only an empty file, which no row of data reveals.
    """
    found = set()
    for t in tables:
        for f in read_snapshot(spark, root, t).inputFiles():
            for part in f.split("/"):
                if part.startswith("run_date="):
                    found.add(dt.date.fromisoformat(part.split("=", 1)[1]))
    return sorted(found)


def read_snapshot(spark: SparkSession, root: str, table: str, run_date: dt.date | None = None) -> DataFrame:
    """A table's snapshots with ``run_date`` as a column; with ``run_date`` only that folder is read.

    With a date, the other dates' folders are neither listed nor opened, and the columns are those stored
    under that date.
    """
    base = f"{root.rstrip('/')}/{table}"
    df = spark.read.option("basePath", base).parquet(base if run_date is None else snapshot_folder(root, table, run_date))
    return df.select("run_date", *[c for c in df.columns if c != "run_date"])


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Files each holding one top-level JSON array of documents, one row per element.

    An array file must be parsed whole, so each file is one task: land many moderate files (or
    convert them once to JSON Lines with :func:`write_json_archive`) rather than one huge array.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)
