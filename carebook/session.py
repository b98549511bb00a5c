"""Spark session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "carebook"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "carebook", extra: dict | None = None) -> SparkSession:
    """Create a session with adaptive execution on and the web UI off.

    On a cluster, leave ``master`` to spark-submit and raise
    ``shuffle_partitions`` (AQE coalesces small ones at run time).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streaming state (one entry per order, appointment, day or
        # clinic-month) lives in RocksDB, off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and published tables.

    Read from ``spark.checkpoint.dir``; when a session has none, fall back to
    the session's warehouse folder, which is shared storage on a cluster.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/" + WORK_SUBDIR


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, reusing the configured folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark) + "/checkpoints"
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def reports_dir(spark: SparkSession) -> str:
    """Where jobs publish their named report tables."""
    return shared_dir(spark) + "/reports"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return it read
    back with its lineage cut.

    For an intermediate that several branches of one report consume: Spark
    reuses a shuffle only between identical subplans, so without this each
    branch would rebuild the ledgers it depends on.  Reliable checkpoints
    survive lost executors, unlike cached blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` as a Parquet table of this run in the shared folder and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
