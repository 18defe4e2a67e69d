"""Spark session defaults and the shared work folder.

Jobs that write tables (ingestion, catalog upserts, streaming sinks, saved
models) put them under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Stored bytes of pairs for each part of a read or shuffle.  Repeated values make files small: sorted in memory, pairs take
# some fifteen times as much.
PART_BYTES = 16 << 20

# Settings every job relies on: adaptive execution with skew handling, UTC
# wall clock for the few zone-aware conversions, Arrow for pandas batches.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rentscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session.  A local session without the setting gets a fresh
    private folder (as in tests); a cluster session without it is an error,
    since a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="rentscope-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    root = checkpoint_root(spark)
    path = f"{root}/rentscope-work/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def written(df: DataFrame, job: str, by: str) -> DataFrame:
    """``df``, written once under the shared root in one folder per value of ``by``, its last column.

    Readers take the columns and folders they need, and no join before it runs again.
    """
    path = f"{new_work_dir(df.sparkSession, job)}/rows"
    df.write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def divide_work(spark: SparkSession, path: str) -> None:
    """Let the session read and shuffle in at least one part for every ``PART_BYTES`` of the stored table at ``path``.

    With a fixed number of parts, what one task reads and sorts would grow with the table.  Settings are only ever raised;
    adaptive execution joins parts that turn out small.
    """
    fs, p = _fs_path(spark, path)
    parts = -(-fs.getContentSummary(p).getLength() // PART_BYTES)
    for setting, least in (("spark.sql.shuffle.partitions", 1),
                           ("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)):
        if parts > max(least, int(spark.conf.get(setting, "1"))):
            spark.conf.set(setting, str(parts))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
