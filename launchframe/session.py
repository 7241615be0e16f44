"""Session settings and shared storage locations.

Jobs never assume a machine-local folder on a cluster: anything they write for themselves goes
under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a private temporary folder, so tests and single-machine runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "launchframe", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Checkpoints cut lineage for skew-safe sequences; let Spark delete them once unused.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Read from the session. When unset, a local-mode session gets a fresh temporary folder as its
    checkpoint folder; a cluster session must name one, because executors on other machines cannot
    see a local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="launchframe-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it writes to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in a fresh folder under the shared root and read it back.

    Cuts the lineage like ``checkpoint()`` but stores columns compressed, which is much cheaper for
    wide text rows; use ``checkpoint()`` instead when the result's partitioning must be kept.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
