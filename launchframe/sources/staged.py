"""Staged CSV objects held as text: records, headers and cells, all parsed on Spark.

Each staged object is one headed CSV text in the processed-zone dialect: comma separated, quotes
doubled inside quoted fields, quoted fields may span lines, ``\\n`` line ends. Records are found
without a driver-side parser: the object is split into lines, and a line starts a new record when
the number of quote characters before it (in that object) is even. A window per object computes
that running count; an object is bounded in size, so one task holding one object is fine. Each
record is then parsed by ``from_csv``, so quoting and escapes follow Spark's CSV reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Reader options matching the processed-zone dialect: quotes are escaped by doubling, values are
# never trimmed.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

NULL_MARKER = "\\N"


def staged_records(staged: DataFrame, key: str = "object_key", body: str = "body") -> DataFrame:
    """One row per CSV record: every column of ``staged`` but ``body``, ``record_no``, ``text`` and
    ``header_text`` (the object's first record).

    ``record_no`` 0 is the header. Blank lines outside quotes are not records. The objects are hash
    partitioned by key once, as whole bodies (an explicit count, so adaptive execution keeps the
    parallelism); splitting into lines, the line window and the grouping into records then all run
    inside those partitions with no further shuffle.
    """
    keep = [c for c in staged.columns if c != body]
    n = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (staged.repartition(n, key)
             .select(*keep, F.posexplode(F.split(F.col(body), "\n")).alias("_line_no", "_line")))
    w = Window.partitionBy(key).orderBy("_line_no")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    quotes = F.length("_line") - F.length(F.regexp_replace("_line", '"', ""))
    before = F.coalesce(F.sum(quotes).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    flagged = lines.select("*", (before % 2 == 0).alias("_starts"))
    numbered = flagged.select(
        "*", (F.sum(F.col("_starts").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
        .alias("record_no"))
    with_header = numbered.select(
        "*", F.array_join(F.collect_list(F.when(F.col("record_no") == 0, F.col("_line"))).over(whole), "\n")
        .alias("header_text"))
    # A blank line outside quotes has no quotes, so it is a whole "record" of its own: drop it.
    return (with_header.groupBy(*keep, "record_no")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_line_no", "_line"))),
                                          lambda x: x["_line"]), "\n").alias("text"),
                 F.first("header_text").alias("header_text"))
            .where(F.col("text") != ""))


def split_fields(text: str, width: int) -> F.Column:
    """The record's fields as an array of strings; unquoted empty fields are null.

    Text without a quote character is split natively on the separator; only quoted text goes
    through ``from_csv`` (which yields ``width`` fields, missing ones null).
    """
    t = F.col(text)
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(t, schema, CSV_OPTIONS)
    quoted = F.array(*[parsed.getField(f"c{i}") for i in range(width)])
    plain = F.transform(F.split(t, ",", -1), lambda v: F.when(v != "", v))
    return F.when(t.contains('"'), quoted).otherwise(plain)


def header_width(staged: DataFrame, body: str = "body") -> int:
    """An upper bound on the number of fields in any object's header.

    Counts the separators of each object's first line only, so this is one cheap scan with no
    shuffle; quoted names holding a comma only make the bound larger.
    """
    first_line = F.substring_index(F.col(body), "\n", 1)
    row = staged.agg(F.max(F.size(F.split(first_line, ","))).alias("w")).first()
    return int(row["w"] or 1) + 1


def _names(text: str, width: int) -> F.Column:
    """A header's column names at their positions; an empty name stays, as empty text."""
    fields = split_fields(text, width)
    last = F.array_max(F.transform(fields, lambda v, i: F.when(v.isNotNull(), i + 1).otherwise(0)))
    named = F.transform(fields, lambda v: F.coalesce(v, F.lit("")))
    # from_csv fills up a quoted header to the full width, so what follows its last name is cut off.
    return F.when(F.col(text).contains('"'), F.slice(named, 1, last)).otherwise(named)


def cells(staged: DataFrame, width: int | None = None, records: DataFrame | None = None) -> DataFrame:
    """Records with ``header`` (the object's column names) and ``fields`` (this record's values).

    Empty fields and the two characters ``\\N`` are null. Header rows are left out. Pass
    ``records`` (from :func:`staged_records`) to reuse an earlier split of the same objects.
    """
    width = width or header_width(staged)
    records = (records if records is not None else staged_records(staged)).where(F.col("record_no") > 0)
    fields = F.transform(split_fields("text", width),
                         lambda v: F.when((v != "") & (v != F.lit(NULL_MARKER)), v))
    header = _names("header_text", width)
    return records.select(*[c for c in records.columns if c not in ("text", "header_text")],
                          fields.alias("fields"), header.alias("header"))


def headers(staged: DataFrame, records: DataFrame | None = None, width: int | None = None) -> DataFrame:
    """One row per object: its key columns and ``header``, the list of column names."""
    width = width or header_width(staged)
    records = (records if records is not None else staged_records(staged)).where(F.col("record_no") == 0)
    return records.select(*[c for c in records.columns if c not in ("record_no", "text", "header_text")],
                          _names("text", width).alias("header"))
