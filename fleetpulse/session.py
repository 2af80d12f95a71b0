"""Session settings and durable working folders.

Every job assumes UTC: event times are instants and all hour and date
boundaries are UTC boundaries. Jobs that write intermediate tables, stream
checkpoints or archives do so below the folder named by the session setting
``spark.checkpoint.dir``, which on a cluster must be shared storage that every
executor and the driver can reach.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(app_name: str = "fleetpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               # Streaming state (latest status per vehicle, window sets) kept in
               # RocksDB on local disk and in checkpoints, not on the JVM heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (hour and date grouping depend on it),
    and let parsed JSON objects repeat a key, of which the last counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the SparkContext). When neither is set and the session runs in local
    mode, a fresh temporary folder becomes the context's checkpoint folder;
    on a cluster the setting is required."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_SETTING} must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/fleetpulse/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder, for results that several later branches
    read (a lost executor then costs a re-read, not a recomputation)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def rewritten(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder, and read
    from it. Unlike a checkpoint, the result carries nothing of the old plan,
    whose conditions would pile up over the turns of a loop."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, wherever the job was started.

    Needed once per session by jobs that run Python functions on executors;
    Spark hands the archive to every executor, later ones included.
    """
    sc = spark.sparkContext
    package = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(package) or any(path.endswith("/fleetpulse-package.zip") for path in sc.listFiles):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="fleetpulse-"), "fleetpulse-package")
    sc.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), "fleetpulse"))
