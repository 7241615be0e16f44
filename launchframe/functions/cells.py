"""Text cells against warehouse column types: does a value fit, and what is it once typed.

Types are the warehouse catalogue's names: ``character varying(n)``, ``integer``, ``bigint``,
``double precision``, ``boolean`` and ``timestamp without time zone``. Everything is a native expression, so checking a
column is one vectorised pass inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchframe.functions.columns import parse_utc_instant

# Optional sign, digits, optionally a fraction of zeros only (some writers emit integers as 12.0).
INTEGER_TEXT = r"^[+-]?\d+(\.0+)?\z"


def _integer_part(cell: Column) -> Column:
    return F.regexp_extract(cell, r"^([+-]?\d+)", 1)


def parse_time(cell: Column, formats: Sequence[str] = ()) -> Column:
    """ISO-8601 text, or text in one of ``formats`` (Spark's datetime patterns), as ``timestamp_ntz``; else null."""
    others = [F.try_to_timestamp(cell, F.lit(f)).cast("timestamp_ntz") for f in formats]
    return F.coalesce(parse_utc_instant(cell), *others)


def fits_type(cell: Column, data_type: Column, time_formats: Sequence[str] = ()) -> Column:
    """True when the non-null text ``cell`` fits the catalogue type named by ``data_type``.

    ``data_type`` may vary per row (a column of the catalogue), so one expression checks every
    column of every table.
    """
    varchar_limit = F.regexp_extract(data_type, r"^character varying\((\d+)\)$", 1).try_cast("int")
    return (F.when(data_type.startswith("character varying"),
                   F.coalesce(F.octet_length(cell) <= varchar_limit, F.lit(True)))
            .when(data_type == "integer",
                  cell.rlike(INTEGER_TEXT) & _integer_part(cell).try_cast("int").isNotNull())
            .when(data_type == "bigint",
                  cell.rlike(INTEGER_TEXT) & _integer_part(cell).try_cast("bigint").isNotNull())
            .when(data_type == "double precision", cell.try_cast("double").isNotNull())
            .when(data_type == "boolean", F.lower(cell).isin("true", "false"))
            .when(data_type.startswith("timestamp"), parse_time(cell, time_formats).isNotNull())
            .otherwise(F.lit(True)))


def spark_type(data_type: str) -> str:
    """The Spark type a catalogue type loads into."""
    if data_type.startswith("character varying"):
        return "string"
    if data_type in ("integer", "bigint"):
        return "bigint"
    if data_type == "double precision":
        return "double"
    if data_type == "boolean":
        return "boolean"
    if data_type.startswith("timestamp"):
        return "timestamp_ntz"
    raise ValueError(f"unsupported catalogue type {data_type!r}")


def typed_cell(cell: Column, data_type: str, time_formats: Sequence[str] = ()) -> Column:
    """A fitting text cell converted to its loaded type (null stays null)."""
    target = spark_type(data_type)
    if target == "bigint":
        return _integer_part(cell).try_cast("bigint")
    if target == "double":
        return cell.try_cast("double")
    if target == "boolean":
        return F.lower(cell) == F.lit("true")
    if target == "timestamp_ntz":
        return parse_time(cell, time_formats)
    return cell
