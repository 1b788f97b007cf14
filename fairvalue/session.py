"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps (report dates are derived from
# fetch times), adaptive execution for runtime join choice and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[8]", app_name: str = "fairvalue",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Local session for tests and command-line runs.

    On a cluster the session comes from the launcher; only settings that are
    still unset there are filled in by :func:`ensure_defaults`.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "16g"
    conf["spark.ui.showConsoleProgress"] = "false"
    # Checkpoint files of DataFrames that are gone are removed by Spark.
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_defaults(spark)
    return spark


def ensure_defaults(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need, leaving explicit ones alone."""
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, DEFAULT_CONF[key])
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, DEFAULT_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (the cluster's shared storage). When it is
    unset, a local session takes and registers a fresh folder under the system
    temporary directory; on a cluster, where executors could not read it, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        import tempfile

        root = tempfile.mkdtemp(prefix="fairvalue-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """Filesystem path for a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def freeze(df):
    """Materialise a DataFrame that several later stages read.

    A reliable checkpoint to the shared folder cuts the lineage (a lost
    executor does not force a recompute from the raw tables) and keeps the
    plans of the consumers small. The checkpoint keeps the output
    partitioning, so consumers that join or group on the same keys do not
    shuffle again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df):
    """Write a DataFrame that several later stages read as Parquet, and read it back.

    Like :func:`freeze` it cuts the lineage. Readers take only the columns they
    need, which suits wide rows; the partitioning is not kept.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deal(df, *keys):
    """Deal rows out over all shuffle partitions by a hash of ``keys``.

    For rows that are small once compressed but costly to work on. Their number of partitions
    is given here, as adaptive execution goes by size and would join them again.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
