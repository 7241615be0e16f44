"""Batch analyses of the launch feed: one row per delivery of one launch document as JSON text.

A *version* is a distinct ``delivery_id`` whose body is one JSON object with a non-null ``id``.
Redelivered copies share a ``delivery_id`` and are identical, so any one of them serves. Bodies are
parsed once under the declared document schema (``from_json``): a missing key and JSON null both
read as null, unknown keys are ignored, escapes are decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.functions.columns import MICROS_A_DAY, micros_between, parse_utc_instant, utc_instant_sql
from launchframe.operators.sequences import exact_median, sequence_within
from launchframe.schemas import LAUNCH_DOC_DDL
from launchframe.session import new_work_dir
from launchframe.sources.tables import read_table


def is_json_object(body: str | Column) -> Column:
    """True when the text parses as one JSON object (not an array, scalar or truncated text)."""
    b = F.col(body) if isinstance(body, str) else body
    # As the only element of an array, since text after an object would otherwise be ignored.
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]")))
    return F.json_object_keys(b).isNotNull() & F.coalesce(alone == 1, F.lit(False))


def parse_bodies(feed: DataFrame) -> DataFrame:
    """Adds ``is_object`` and ``doc`` (the body under the document schema, null unless an object)."""
    obj = is_json_object("body")
    return feed.select("*", obj.alias("is_object"),
                       F.when(obj, F.from_json("body", LAUNCH_DOC_DDL)).alias("doc"))


def distinct_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``delivery_id``: redelivered copies are identical, so any one is kept."""
    return feed.dropDuplicates(["delivery_id"])


def scan_json_documents(feed: DataFrame) -> DataFrame:
    """Typed nested documents from every feed row whose body is one JSON object (repeats kept)."""
    return parse_bodies(feed).where("is_object").select("delivery_id", "doc.*")


def versions(feed: DataFrame) -> DataFrame:
    """Distinct deliveries with a JSON-object body and a non-null id, parsed."""
    parsed = parse_bodies(distinct_deliveries(feed))
    return (parsed.where(F.col("is_object") & F.col("doc.id").isNotNull())
            .select("delivery_id", "fetched_at", "received_at", "source", "doc"))


def quarantine(feed: DataFrame) -> DataFrame:
    """Deliveries that cannot be loaded: 'malformed' bodies, or objects with a missing/null id.

    Copies of a delivery are identical, so the reason is found first and only the few quarantined
    rows are shuffled to drop copies.
    """
    parsed = parse_bodies(feed)
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
              .when(F.col("doc.id").isNull(), F.lit("missing_id")))
    return distinct_deliveries(parsed.select("delivery_id", "received_at", reason.alias("reason"), "body")
                               .where(F.col("reason").isNotNull()))


def late_deliveries(feed: DataFrame, max_lateness_seconds: int = 86_400) -> DataFrame:
    """Deliveries landing more than ``max_lateness_seconds`` after their fetch (exactly is on time)."""
    micros = F.unix_micros("received_at") - F.unix_micros("fetched_at")
    late = (feed.where(micros > F.lit(max_lateness_seconds * 1_000_000))
            .select("delivery_id", "fetched_at", "received_at",
                    F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds")))
    # Copies of a delivery are identical, so filtering before dropping copies shuffles only late rows.
    return distinct_deliveries(late)


def latest_versions(vers: DataFrame) -> DataFrame:
    """The newest version per launch: latest ``fetched_at``, then the higher ``delivery_id``.

    ``max_by`` is a partial aggregate, so a launch with many versions never gathers in one place.
    Merging a batch into a stored result with this same rule is idempotent.
    """
    newest = F.max_by(F.struct("delivery_id", "fetched_at", "doc"), F.struct("fetched_at", "delivery_id"))
    return (vers.groupBy(F.col("doc.id").alias("launch_id")).agg(newest.alias("v"))
            .select("launch_id", "v.delivery_id", "v.fetched_at",
                    F.col("v.doc.name").alias("name"),
                    parse_utc_instant(F.col("v.doc.date_utc")).alias("date_utc"),
                    F.col("v.doc.success").alias("success"),
                    F.col("v.doc.upcoming").alias("upcoming"),
                    F.col("v.doc.flight_number").alias("flight_number")))


def change_log(vers: DataFrame) -> DataFrame:
    """Each version whose success, upcoming flag or date text differs from the version before.

    Ordered per launch by ``fetched_at`` then ``delivery_id``; nulls compare equal to each other.
    Uses the skew-safe sequence, so even a launch with a huge number of versions is spread over
    many tasks.
    """
    flat = vers.select(F.col("doc.id").alias("launch_id"), "delivery_id", "fetched_at",
                       F.col("doc.success").alias("success"), F.col("doc.upcoming").alias("upcoming"),
                       F.col("doc.date_utc").alias("date_utc"))
    seq = sequence_within(flat, "launch_id", [F.col("fetched_at").asc(), F.col("delivery_id").asc()],
                          carry=["success", "upcoming", "date_utc"], position="version_no", prefix="old_")
    changed = (~F.col("old_success").eqNullSafe(F.col("success"))
               | ~F.col("old_upcoming").eqNullSafe(F.col("upcoming"))
               | ~F.col("old_date_utc").eqNullSafe(F.col("date_utc")))
    return (seq.where((F.col("version_no") > 1) & changed)
            .select("launch_id", "delivery_id", "fetched_at", "old_success",
                    F.col("success").alias("new_success"), "old_upcoming",
                    F.col("upcoming").alias("new_upcoming"), "old_date_utc",
                    F.col("date_utc").alias("new_date_utc")))


def schedule_slips(feed: DataFrame) -> DataFrame:
    """Launches flown that were once announced: ``launch_id``, ``launchpad`` and ``slip`` in microseconds.

    The slip runs from the date of the first version that was still upcoming to the last version's date.
    Both come out of one partial aggregate over the deliveries; copies of a delivery change neither.
    """
    doc = F.from_json("body", "id string, upcoming boolean, date_utc string, launchpad string")
    parsed = feed.where(is_json_object("body")).select(F.struct("fetched_at", "delivery_id").alias("at"), doc.alias("doc"))
    last = F.max_by("doc", "at").alias("last")
    announced = F.min_by("doc.date_utc", F.when(F.col("doc.upcoming"), F.col("at"))).alias("announced")
    launches = parsed.where(F.col("doc.id").isNotNull()).groupBy(F.col("doc.id").alias("launch_id")).agg(last, announced)
    slip = micros_between(parse_utc_instant("announced"), parse_utc_instant("last.date_utc"))
    return launches.where(~F.col("last.upcoming")).select("launch_id", "last.launchpad", slip.alias("slip")).where(F.col("slip").isNotNull())


def schedule_slip_by_site(feed: DataFrame, pads: DataFrame) -> DataFrame:
    """Per launch site: launches with a slip, those flown later than announced, and the median slip in days."""
    slips = schedule_slips(feed).where(F.col("launchpad").isNotNull())
    counts = slips.groupBy("launchpad").agg(F.count(F.lit(1)).cast("bigint").alias("launches"),
                                            F.count_if(F.col("slip") > 0).cast("bigint").alias("slipped"))
    names = pads.select(F.col("pad_id").alias("launchpad"), F.col("name").alias("site_name"))
    return counts.join(exact_median(slips, ["launchpad"], "slip", "median_slip"), "launchpad").join(names, "launchpad", "left").select(
        "launchpad", "site_name", "launches", "slipped", (F.col("median_slip") / MICROS_A_DAY).alias("median_slip_days"))


def revision_sessions(vers: DataFrame, gap_seconds: int = 7 * 86_400) -> DataFrame:
    """Sessions of a launch's versions split where more than ``gap_seconds`` pass without a fetch.

    Event time is ``fetched_at``, so arrival order does not matter; a gap of exactly the limit
    stays in the session. Two skew-safe sequence passes: the first finds each version's previous
    fetch (and so where sessions start), the second numbers sessions by a running count of starts,
    over the slices into which the first has cut the versions.
    """
    order = [F.col("fetched_at").asc(), F.col("delivery_id").asc()]
    flat = vers.select(F.col("doc.id").alias("launch_id"), "delivery_id", "fetched_at")
    prev = sequence_within(flat, "launch_id", order, carry=["fetched_at"], position="version_no", slice_as="slice")
    gap = F.unix_micros("fetched_at") - F.unix_micros("previous_fetched_at")
    starts = prev.select("launch_id", "delivery_id", "fetched_at", "slice",
                         (F.col("previous_fetched_at").isNull() | (gap > F.lit(gap_seconds * 1_000_000)))
                         .cast("bigint").alias("starts"))
    numbered = sequence_within(starts, "launch_id", order, carry=[], position="version_no", running=["starts"], slice_as="slice")
    return (numbered.groupBy("launch_id", "starts_running")
            .agg(F.min("fetched_at").alias("session_start"), F.max("fetched_at").alias("session_end"),
                 F.count_distinct("delivery_id").cast("bigint").alias("versions"))
            .select("launch_id", "session_start", "session_end", "versions"))


def version_history(vers: DataFrame) -> DataFrame:
    """Every version of each launch with the interval during which it was the newest one.

    ``valid_from`` is the version's ``fetched_at``; ``valid_to`` the next version's (null for the
    current one), ordered by ``fetched_at`` then ``delivery_id``. Running the skew-safe sequence in
    descending order makes its "previous" row the next version, so no self-join is needed.
    """
    flat = vers.select(F.col("doc.id").alias("launch_id"), "delivery_id", "fetched_at",
                       F.col("doc.success").alias("success"), F.col("doc.upcoming").alias("upcoming"),
                       parse_utc_instant(F.col("doc.date_utc")).alias("date_utc"))
    seq = sequence_within(flat, "launch_id", [F.col("fetched_at").desc(), F.col("delivery_id").desc()],
                          carry=["fetched_at"], position="versions_after", prefix="next_")
    return seq.select("launch_id", "delivery_id", F.col("fetched_at").alias("valid_from"),
                      F.col("next_fetched_at").alias("valid_to"), "success", "upcoming", "date_utc",
                      (F.col("versions_after") == 1).alias("is_current"))


def as_of(history: DataFrame, at) -> DataFrame:
    """Each launch as it stood at instant ``at``: the version fetched at or before it and not yet
    replaced (``valid_from <= at < valid_to``). Launches first fetched after ``at`` are absent."""
    t = F.lit(at)
    return (history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
            .select("launch_id", "delivery_id", "valid_from", "success", "upcoming", "date_utc"))


def snapshot_mismatch(latest: DataFrame, docs: DataFrame) -> DataFrame:
    """Launches whose newest feed version agrees with no snapshot document of the same id.

    Agreement needs the same success (null equals null) and the same parsed date (null equals
    null). Only ids on both sides count.
    """
    snap = (docs.where(F.col("id").isNotNull())
            .select(F.col("id").alias("launch_id"), F.col("success").alias("doc_success"),
                    parse_utc_instant("date_utc").alias("doc_date")))
    agree = (F.col("doc_success").eqNullSafe(F.col("feed_success"))
             & F.col("doc_date").eqNullSafe(F.col("feed_date_utc")))
    return (latest.select("launch_id", F.col("success").alias("feed_success"),
                          F.col("date_utc").alias("feed_date_utc"))
            .join(snap, "launch_id", "inner")
            .groupBy("launch_id", "feed_success", "feed_date_utc")
            .agg(F.count(F.lit(1)).cast("bigint").alias("docs_rows"), F.bool_or(agree).alias("_agrees"))
            .where(~F.col("_agrees"))
            .select("launch_id", "feed_success", "feed_date_utc", "docs_rows"))


# Jobs over a folder of tables --------------------------------------------------------------------

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "launch_feed")


def scan_json_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_json_documents(_feed(spark, root))


def feed_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantined deliveries where they can be inspected and returns them read back."""
    out = new_work_dir(spark, "feed_quarantine")
    quarantine(_feed(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def late_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    return late_deliveries(_feed(spark, root))


def feed_latest_launches_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(versions(_feed(spark, root)))


def feed_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    return change_log(versions(_feed(spark, root)))


def feed_revision_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return revision_sessions(versions(_feed(spark, root)))


def schedule_slip_by_site_job(spark: SparkSession, root: str) -> DataFrame:
    return schedule_slip_by_site(_feed(spark, root), read_table(spark, root, "pads"))


def launch_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    return version_history(versions(_feed(spark, root)))


def launch_as_of_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Launches as they stood at ``at`` (default 2026-12-01 00:00 UTC, a zone-aware instant)."""
    import datetime as dt
    at = at or dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    return as_of(version_history(versions(_feed(spark, root))), at)


def snapshot_feed_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_mismatch(latest_versions(versions(_feed(spark, root))), read_table(spark, root, "launch_docs"))


def feed_dedup_deliveries_batch(spark: SparkSession, root: str) -> DataFrame:
    return distinct_deliveries(_feed(spark, root))


# Expected-result SQL (DuckDB) --------------------------------------------------------------------------

_OBJ = "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"
_DISTINCT = "(SELECT DISTINCT * FROM launch_feed)"
# Only object bodies are handed to the JSON operators: DuckDB evaluates both sides of AND.
_PARSED = f"(SELECT *, CASE WHEN {_OBJ} THEN body END AS obj FROM {_DISTINCT})"
_VERSIONS = f"""
(SELECT delivery_id, fetched_at, received_at, source, obj AS body, obj->>'$.id' AS launch_id
 FROM {_PARSED} WHERE obj->>'$.id' IS NOT NULL)
"""
_LATEST = f"""
(SELECT launch_id, delivery_id, fetched_at, body->>'$.name' AS name,
        {utc_instant_sql("(body->>'$.date_utc')")} AS date_utc,
        (body->>'$.success')::BOOLEAN AS success, (body->>'$.upcoming')::BOOLEAN AS upcoming,
        (body->>'$.flight_number')::BIGINT AS flight_number
 FROM (SELECT *, row_number() OVER (PARTITION BY launch_id ORDER BY fetched_at DESC, delivery_id DESC) AS rn
       FROM {_VERSIONS}) WHERE rn = 1)
"""

FEED_QUARANTINE_SQL = f"""
SELECT delivery_id, received_at, CASE WHEN obj IS NULL THEN 'malformed' ELSE 'missing_id' END AS reason, body
FROM {_PARSED} WHERE obj IS NULL OR obj->>'$.id' IS NULL
"""

LATE_DELIVERIES_SQL = f"""
SELECT delivery_id, fetched_at, received_at,
       ((epoch_us(received_at) - epoch_us(fetched_at)) // 1000000)::BIGINT AS lateness_seconds
FROM {_DISTINCT} WHERE epoch_us(received_at) - epoch_us(fetched_at) > 86400000000
"""

FEED_LATEST_LAUNCHES_SQL = f"SELECT * FROM {_LATEST}"

FEED_CHANGE_LOG_SQL = f"""
SELECT launch_id, delivery_id, fetched_at, old_success, new_success, old_upcoming, new_upcoming,
       old_date_utc, new_date_utc
FROM (SELECT launch_id, delivery_id, fetched_at,
             (body->>'$.success')::BOOLEAN AS new_success, (body->>'$.upcoming')::BOOLEAN AS new_upcoming,
             body->>'$.date_utc' AS new_date_utc,
             lag((body->>'$.success')::BOOLEAN) OVER w AS old_success,
             lag((body->>'$.upcoming')::BOOLEAN) OVER w AS old_upcoming,
             lag(body->>'$.date_utc') OVER w AS old_date_utc,
             row_number() OVER w AS n
      FROM {_VERSIONS} WINDOW w AS (PARTITION BY launch_id ORDER BY fetched_at, delivery_id))
WHERE n > 1 AND (old_success IS DISTINCT FROM new_success OR old_upcoming IS DISTINCT FROM new_upcoming
                 OR old_date_utc IS DISTINCT FROM new_date_utc)
"""

FEED_REVISION_SESSIONS_SQL = f"""
SELECT launch_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
       count(DISTINCT delivery_id)::BIGINT AS versions
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR fetched_at - prev > INTERVAL 7 DAY THEN 1 ELSE 0 END)
                 OVER (PARTITION BY launch_id ORDER BY fetched_at, delivery_id) AS session_no
      FROM (SELECT *, lag(fetched_at) OVER (PARTITION BY launch_id ORDER BY fetched_at, delivery_id) AS prev
            FROM {_VERSIONS}))
GROUP BY launch_id, session_no
"""

SNAPSHOT_FEED_MISMATCH_SQL = f"""
SELECT f.launch_id, f.success AS feed_success, f.date_utc AS feed_date_utc, count(*)::BIGINT AS docs_rows
FROM {_LATEST} f
JOIN (SELECT id, success, {utc_instant_sql('date_utc')} AS d FROM launch_docs WHERE id IS NOT NULL) s
  ON f.launch_id = s.id
GROUP BY f.launch_id, f.success, f.date_utc
HAVING NOT bool_or(s.success IS NOT DISTINCT FROM f.success AND s.d IS NOT DISTINCT FROM f.date_utc)
"""

FEED_DEDUP_DELIVERIES_SQL = f"SELECT * FROM {_DISTINCT}"

LAUNCH_VERSION_HISTORY_SQL = f"""
SELECT launch_id, delivery_id, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to,
       (body->>'$.success')::BOOLEAN AS success, (body->>'$.upcoming')::BOOLEAN AS upcoming,
       {utc_instant_sql("(body->>'$.date_utc')")} AS date_utc,
       lead(fetched_at) OVER w IS NULL AS is_current
FROM {_VERSIONS} WINDOW w AS (PARTITION BY launch_id ORDER BY fetched_at, delivery_id)
"""

LAUNCH_AS_OF_SQL = f"""
SELECT launch_id, delivery_id, valid_from, success, upcoming, date_utc
FROM ({LAUNCH_VERSION_HISTORY_SQL})
WHERE valid_from <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-12-01 00:00:00+00')
"""

SCHEDULE_SLIP_BY_SITE_SQL = f"""
WITH versions AS (SELECT launch_id, body->>'$.launchpad' AS launchpad, (body->>'$.upcoming')::BOOLEAN AS upcoming,
                         epoch_us({utc_instant_sql("(body->>'$.date_utc')")}) AS t,
                         row_number() OVER (PARTITION BY launch_id ORDER BY fetched_at DESC, delivery_id DESC) AS newest,
                         row_number() OVER (PARTITION BY launch_id, (body->>'$.upcoming')::BOOLEAN
                                            ORDER BY fetched_at, delivery_id) AS oldest
                  FROM {_VERSIONS}),
     slips AS (SELECT l.launchpad, (l.t - a.t)::DOUBLE AS slip
               FROM versions l JOIN versions a ON l.launch_id = a.launch_id
               WHERE l.newest = 1 AND l.upcoming = false AND a.upcoming = true AND a.oldest = 1
                 AND l.t IS NOT NULL AND a.t IS NOT NULL AND l.launchpad IS NOT NULL)
SELECT s.launchpad, p.name AS site_name, count(*)::BIGINT AS launches, count(*) FILTER (WHERE slip > 0)::BIGINT AS slipped,
       median(slip) / 86400000000 AS median_slip_days
FROM slips s LEFT JOIN pads p ON s.launchpad = p.pad_id GROUP BY s.launchpad, p.name
"""
