"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tickerflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time toward 256 MB each; skew-join splitting guards against a hot
    ticker or trader.  All time parts are UTC.

    Stream state stays in the default store: the streaming aggregations keep
    one entry per ticker-hour or per open minute, and the large memories of
    seen ids live in the streams' own output tables.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, so dates and hours are UTC parts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint
    folder.  Only a local session with neither gets a fresh folder of its own,
    which becomes the context's checkpoint folder so later jobs share it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerflow-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, inside the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, on any file system Spark can reach."""
    fs, hpath = _file_system(spark, source)
    if not fs.rename(hpath, _file_system(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing file (not a folder)."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())
