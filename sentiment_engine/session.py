"""Spark session construction and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


STORED_BLOCK = 32 << 20  # bytes of a stored table that a writing task holds in memory


def build_session(app_name: str = "sentiment_engine", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package.

    Adaptive execution stays on so shuffle partitions coalesce at runtime and
    skewed join partitions are split. Time is pinned to UTC because months and
    days of reviews are defined in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from ``spark.checkpoint.dir`` or from a checkpoint folder set on the
    SparkContext. A job that needs durable intermediate tables fails clearly
    when neither is set instead of falling back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for the session")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the package's area of the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "sentiment_engine", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path that no earlier run has used, for tables written once."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and return it as read from there.

    Later steps then neither compute it again nor see other rows if executors are lost.
    Zstandard gives its native memory back at once, unlike Spark's default codec.
    """
    path = fresh_path(df.sparkSession, "tables", name)
    df.write.options(**{"parquet.block.size": STORED_BLOCK, "compression": "zstd"}).parquet(path)
    return df.sparkSession.read.parquet(path)


def folder_key(folder: str) -> str:
    """A short, stable name for an input folder, used to keep outputs apart."""
    import hashlib

    norm = os.path.normpath(folder)
    return os.path.basename(norm) + "-" + hashlib.sha1(norm.encode()).hexdigest()[:10]


def spread(df):
    """Spread an input with fewer splits than the cluster's cores before heavy row work.

    A table stored as one large row group scans as a single partition, which
    would run all text processing in one task. Inputs that already have
    enough splits are returned untouched, so large tables pay no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def dealt(df: DataFrame) -> DataFrame:
    """Deal rows one by one over the shuffle partitions before a grouping that sorts whole rows.

    A file may be one large split, and the task that reads it would sort all of
    it. Dealing holds no rows; ``repartition`` without a key sorts them first.
    """
    return df.withColumn("__row", F.monotonically_increasing_id()).repartition("__row").drop("__row")
