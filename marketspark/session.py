"""Spark session settings and shared output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# broadcast decisions behind a size check, partition coalescing, skew-join
# splitting) and ANSI arithmetic.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marketspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's settings applied."""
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
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Only a local-mode session without that setting gets a fresh scratch folder,
    which is then registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="marketspark-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint root."""
    path = f"{checkpoint_root(spark)}/marketspark/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file://"):
        os.makedirs(path.replace("file://", ""), exist_ok=True)
    return path


def materialize(df):
    """Write a batch DataFrame that a plan reads several times to Parquet and read it back.

    The copy lands in the shared checkpoint folder, which cuts the lineage and survives
    lost executors; Parquet is far cheaper to write and read than row checkpoints.
    Streaming DataFrames pass through unchanged.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/marketspark/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread_small_input(df):
    """Round-robin a batch scan that has fewer splits than the session has cores.

    A landed table stored as one large row group reads as a single task; parsing it
    then uses one core. Large tables already have many splits and pass through
    unchanged, as do streams.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
