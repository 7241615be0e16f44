"""Scalar column expressions of the launch domain.

All of them are built-in Spark expressions, so they run JVM-side inside whole-stage codegen and
never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: date, 'T' or space, time with optional fraction, then 'Z', a +HH:MM or
# -HH:MM offset, or nothing (which means UTC).
ISO_INSTANT_PATTERN = (r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?"
                       r"(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z")


MICROS_A_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_instant(text: str | Column) -> Column:
    """ISO-8601 text to the UTC instant as ``timestamp_ntz``; null when null or unparseable.

    The offset is applied (``2020-01-01T18:00:00-05:00`` is ``2020-01-01 23:00:00``), fractions
    are kept to the microsecond, and impossible dates such as February 30 give null. Parsing uses
    the text's own fields, so the session time zone cannot change the result.
    """
    t = _col(text)
    # Once the anchored pattern matches, date and time fields sit at fixed positions from the start and
    # an offset at fixed positions from the end; only the fraction needs a regex of its own.
    def field(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    fraction = F.regexp_extract(t, r"^.{19}(\.\d+)", 1)
    seconds = F.concat(F.substring(t, 18, 2), F.substring(fraction, 1, 7)).try_cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), seconds)
    sign = F.substring(t, -6, 1)

    def signed(pos: int) -> Column:
        return F.concat(sign, F.substring(t, pos, 2)).try_cast("int")

    offset_minutes = F.when(sign.isin("+", "-"), signed(-5) * 60 + signed(-2)).otherwise(F.lit(0))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), F.timestamp_add("MINUTE", -offset_minutes, local))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a zoned ``timestamp`` whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_A_DAY)).cast("int"))


def launch_year(ts: str | Column) -> Column:
    """Year of a ``timestamp_ntz`` holding UTC, as bigint."""
    return F.year(_col(ts)).cast("bigint")


def launch_month(ts: str | Column) -> Column:
    """Month (1 to 12) of a ``timestamp_ntz`` holding UTC, as bigint."""
    return F.month(_col(ts)).cast("bigint")


def days_calendar(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-day boundaries crossed: date of ``later`` minus date of ``earlier``.

    2020-01-01 23:00 to 2020-02-20 01:00 is 50. This is SQL's DATEDIFF in days.
    """
    return F.datediff(_col(later), _col(earlier)).cast("bigint")


def days_elapsed(earlier: str | Column, later: str | Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, rounded toward zero.

    2020-01-01 23:00 to 2020-02-20 01:00 is 49. Ordered gaps are never negative, so this is the
    floor of the elapsed time.
    """
    return F.timestamp_diff("DAY", _col(earlier), _col(later)).cast("bigint")


def micros_between(earlier: str | Column, later: str | Column) -> Column:
    """Microseconds from ``earlier`` to ``later``, negative when they are the other way round."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)).cast("bigint")


def success_label(success: str | Column) -> Column:
    """'Success' when the flag is true; 'Failure' when it is false or null."""
    return F.when(_col(success), F.lit("Success")).otherwise(F.lit("Failure"))


def array_to_text(values: str | Column, sep: str = ",") -> Column:
    """Non-null elements joined by ``sep`` in list order; '' for an empty list; null for null.

    ``array_join`` keeps a null list null, where ``concat_ws`` would turn it into ''.
    """
    return F.array_join(_col(values), sep)


def year_month_label(year: str | Column, month: str | Column) -> Column:
    """'2020-2' style label: plain integers, no zero padding."""
    return F.concat_ws("-", _col(year).cast("string"), _col(month).cast("string"))


# The same parse written for DuckDB, used by the SQL that tests the queries. ``{c}`` is the text
# column. Fractions are cut to microseconds; the offset is subtracted to reach UTC.
ISO_INSTANT_DUCKDB = (
    r"(CASE WHEN regexp_full_match({c}, '(\d{{4}})-(\d{{2}})-(\d{{2}})[T ](\d{{2}}):(\d{{2}}):(\d{{2}})(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})?') "
    r"THEN try_cast(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8) AS TIMESTAMP) "
    r"+ to_microseconds(coalesce(try_cast(rpad(substr(regexp_extract({c}, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT), 0)) "
    r"- to_minutes(CASE WHEN regexp_matches({c}, '[+-]\d{{2}}:\d{{2}}$') "
    r"THEN (CASE WHEN substr({c}, -6, 1) = '-' THEN -1 ELSE 1 END) "
    r"* (CAST(substr({c}, -5, 2) AS BIGINT) * 60 + CAST(substr({c}, -2, 2) AS BIGINT)) ELSE 0 END) END)"
)


def utc_instant_sql(column: str) -> str:
    """DuckDB expression parsing ``column`` exactly as :func:`parse_utc_instant` does."""
    return ISO_INSTANT_DUCKDB.format(c=column)
