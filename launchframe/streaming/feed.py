"""Structured Streaming jobs over the launch feed.

The feed lands as Parquet files (columns ``delivery_id, fetched_at, received_at, source, body``) in
a landing folder; the file source picks them up in arrival order. Every job:

* takes a delivery into account once, however late it lands: copies are dropped within the micro-batch and
  against the ids that earlier batches landed for the same fetch times. There is no watermark, so
  nothing is ever too late, and no state besides the landed tables;
* writes each micro-batch with ``foreachBatch`` into a folder named after the batch id, overwriting
  it, so a batch replayed after a failure replaces its own output instead of duplicating it;
* keeps its progress in a checkpoint folder, so a stop and restart resumes exactly where it left.

Readers turn the batch folders back into tables. Where a late delivery changes an earlier result (a day's
count, the order of a launch's versions), the batches hold what they add and the reader combines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.functions.columns import parse_utc_instant, utc_day
from launchframe.plans.feed import change_log, distinct_deliveries, latest_versions, parse_bodies, revision_sessions
from launchframe.plans.tables import cores_table

FEED_DDL = "delivery_id bigint, fetched_at timestamp, received_at timestamp, source string, body string"
_SEEN_DDL = "delivery_id bigint, fetched_at timestamp, batch_id bigint"


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed feed as a stream, oldest files first."""
    reader = spark.readStream.schema(FEED_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(query_builder, checkpoint: str) -> None:
    """Process all that has landed, then return; a failed stream raises."""
    query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id}"


def new_deliveries(batch: DataFrame, out_root: str, batch_id: int, keep: bool = False) -> DataFrame:
    """The deliveries of a micro-batch that no earlier batch had, each once; their ids are landed too.

    Copies of a delivery share its fetch time, so only ids fetched within the batch's own span are read:
    recent ones, unless a late delivery widens it. A replayed batch ignores what it landed before.

    With ``keep`` the deliveries are persisted, so they are found once for the ids and all that the caller
    writes of them; the caller unpersists them.
    """
    batch = distinct_deliveries(batch)
    if batch_id > 0:
        first, last = batch.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        seen = (batch.sparkSession.read.schema(_SEEN_DDL).parquet(f"{out_root.rstrip('/')}/seen")
                .where((F.col("batch_id") < batch_id) & F.col("fetched_at").between(F.lit(first), F.lit(last))))
        batch = batch.join(seen, "delivery_id", "left_anti")
    if keep:
        batch = batch.persist()
    batch.select("delivery_id", "fetched_at").write.mode("overwrite").parquet(_batch_path(out_root, "seen", batch_id))
    return batch


def normalized_rows(parsed: DataFrame) -> dict[str, DataFrame]:
    """Launch rows, core rows and quarantined deliveries of one micro-batch of parsed deliveries."""
    good = parsed.where(F.col("is_object") & F.col("doc.id").isNotNull())
    launches = good.select(
        "delivery_id", "fetched_at", F.col("doc.id").alias("launch_id"), F.col("doc.name").alias("name"),
        parse_utc_instant(F.col("doc.date_utc")).alias("date_utc"), F.col("doc.success").alias("success"),
        F.col("doc.upcoming").alias("upcoming"),
        F.coalesce(F.size(F.filter(F.col("doc.cores"), lambda c: c["core"].isNotNull())), F.lit(0))
        .cast("bigint").alias("core_count"))
    cores = (good.select("delivery_id", F.col("doc.id").alias("launch_id"),
                         F.posexplode("doc.cores").alias("core_index", "c"))
             .where(F.col("c.core").isNotNull())
             .select("delivery_id", F.col("core_index").cast("bigint"), "launch_id", F.col("c.core").alias("core"),
                     F.col("c.flight").alias("flight"), F.col("c.landing_attempt").alias("landing_attempt"),
                     F.col("c.landing_success").alias("landing_success")))
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
              .when(F.col("doc.id").isNull(), F.lit("missing_id")))
    quarantine = (parsed.select("delivery_id", "received_at", reason.alias("reason"), "body")
                  .where(F.col("reason").isNotNull()))
    return {"launches": launches, "cores": cores, "quarantine": quarantine}


def _landed_fields(parsed: DataFrame) -> DataFrame:
    """Parsed deliveries without what :func:`normalized_rows` does not land: other document fields, and the text of loadable ones."""
    doc = F.struct("doc.id", "doc.name", "doc.date_utc", "doc.success", "doc.upcoming", "doc.cores").alias("doc")
    loadable = F.col("is_object") & F.col("doc.id").isNotNull()
    return parsed.select("delivery_id", "fetched_at", "received_at", "is_object", F.when(~loadable, F.col("body")).alias("body"), doc)


def stream_normalize(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Land launches, their cores and the quarantined deliveries, one folder set per micro-batch.

    A micro-batch is read and parsed once. Only the fields to land are kept of it, so copies are dropped without
    moving the texts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = _landed_fields(parse_bodies(batch)).persist()
        try:
            new = new_deliveries(parsed, out_root, batch_id, keep=True)
            try:
                for name, df in normalized_rows(new).items():
                    df.write.mode("overwrite").parquet(_batch_path(out_root, name, batch_id))
            finally:
                new.unpersist()
        finally:
            parsed.unpersist()
    _run(stream.writeStream.foreachBatch(write), checkpoint)


def stream_dedup(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Land every delivery once, unparsed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new_deliveries(batch, out_root, batch_id).write.mode("overwrite").parquet(_batch_path(out_root, "deliveries", batch_id))
    _run(stream.writeStream.foreachBatch(write), checkpoint)


def stream_deliveries_per_day(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Land what each micro-batch adds to the deliveries per UTC fetch day and source.

    A late delivery adds to its own day; :func:`read_daily_counts` sums the batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (new_deliveries(batch, out_root, batch_id).groupBy(utc_day(F.col("fetched_at")).alias("fetch_day"), "source")
                  .agg(F.count("*").alias("deliveries")))
        counts.write.mode("overwrite").parquet(_batch_path(out_root, "daily_counts", batch_id))
    _run(stream.writeStream.foreachBatch(write), checkpoint)


def stream_versions(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Land each launch version once, with the fields that sessions and the change log need.

    Both depend on the order of a launch's versions by fetch time, and a late one can land between any two,
    so they are derived when read (:func:`read_revision_sessions`, :func:`read_change_log`). A launch
    fetched very often costs no more than its versions. A micro-batch is read and parsed once; only those fields
    are kept of it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        narrow = F.struct("doc.id", "doc.success", "doc.upcoming", "doc.date_utc").alias("doc")
        parsed = parse_bodies(batch).select("delivery_id", "fetched_at", narrow).persist()
        try:
            new = new_deliveries(parsed, out_root, batch_id).where(F.col("doc.id").isNotNull())
            new.write.mode("overwrite").parquet(_batch_path(out_root, "versions", batch_id))
        finally:
            parsed.unpersist()
    _run(stream.writeStream.foreachBatch(write), checkpoint)


def stream_latest_launches(stream: DataFrame, out_root: str, checkpoint: str, compact_every: int = 20) -> None:
    """Upsert the newest version per launch, batch by batch in arrival order.

    The stored table is log-structured: each batch lands its own winners, and every
    ``compact_every`` batches the winners so far are merged into a new base
    (``compacted/upto=<batch id>``), so a reader only merges the newest base with the batches
    after it. The merge rule (latest ``fetched_at``, then highest ``delivery_id``) is associative
    and idempotent: replaying rows changes nothing and a late, older version never replaces a
    newer one.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_bodies(batch).where(F.col("is_object") & F.col("doc.id").isNotNull())
        winners = parsed.groupBy(F.col("doc.id").alias("launch_id")).agg(
            F.max_by(F.struct("delivery_id", "fetched_at", "received_at", "source", "doc"),
                     F.struct("fetched_at", "delivery_id")).alias("v"))
        (winners.select("v.delivery_id", "v.fetched_at", "v.received_at", "v.source", "v.doc")
         .write.mode("overwrite").parquet(_batch_path(out_root, "launch_versions", batch_id)))
        if compact_every and (batch_id + 1) % compact_every == 0:
            current = _current_versions(spark, out_root, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/compacted/upto={batch_id}")
    _run(stream.writeStream.foreachBatch(write), checkpoint)


def _newest_version_rows(versions: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct(*versions.columns), F.struct("fetched_at", "delivery_id"))
    return versions.groupBy(F.col("doc.id").alias("_id")).agg(newest.alias("_v")).select("_v.*")


def _current_versions(spark: SparkSession, out_root: str, upto: int | None = None) -> DataFrame:
    """The newest version per launch from the newest compacted base and the batches after it."""
    root = out_root.rstrip("/")
    bases = []
    try:
        for f in spark.read.parquet(f"{root}/compacted").inputFiles():
            for part in f.split("/"):
                if part.startswith("upto="):
                    bases.append(int(part.split("=", 1)[1]))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
    usable = [b for b in bases if upto is None or b < upto]
    deltas = spark.read.parquet(f"{root}/launch_versions")
    if upto is not None:
        deltas = deltas.where(F.col("batch_id") <= upto)
    if usable:
        base = max(usable)
        deltas = deltas.where(F.col("batch_id") > base).drop("batch_id").unionByName(
            spark.read.parquet(f"{root}/compacted/upto={base}"))
    else:
        deltas = deltas.drop("batch_id")
    return _newest_version_rows(deltas)


def read_landed(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """All micro-batch folders of one landed table (without the batch id)."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/{table}").drop("batch_id")


def read_daily_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Deliveries per UTC fetch day and source over all micro-batches."""
    return read_landed(spark, out_root, "daily_counts").groupBy("fetch_day", "source").agg(F.sum("deliveries").alias("deliveries"))


def read_latest_launches(spark: SparkSession, out_root: str) -> DataFrame:
    """The current launches table: the newest landed version of each launch."""
    return latest_versions(_current_versions(spark, out_root))


def read_core_uses(spark: SparkSession, out_root: str, cores: DataFrame) -> DataFrame:
    """The warehouse's ``cores`` with those of every landed launch replaced by its newest version's.

    Follows :func:`stream_latest_launches`. A launch's core uses change together: a version without cores leaves it
    without rows. Launches that the feed never had keep their rows, repeats included.
    """
    newest = _current_versions(spark, out_root).select("doc.*")
    kept = cores.join(newest.select(F.col("id").alias("launch_id")), "launch_id", "left_anti")
    return kept.unionByName(cores_table(newest)).select(*cores.columns)


def read_revision_sessions(spark: SparkSession, out_root: str, gap_seconds: int = 7 * 86_400) -> DataFrame:
    """Sessions of each launch's landed versions, split by more than ``gap_seconds`` without a fetch."""
    return revision_sessions(read_landed(spark, out_root, "versions"), gap_seconds)


def read_change_log(spark: SparkSession, out_root: str) -> DataFrame:
    """Changes of result, date text or upcoming flag between a launch's consecutive landed versions."""
    return change_log(read_landed(spark, out_root, "versions"))
