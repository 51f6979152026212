"""Session helpers: building a session, the shared work folder, table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def create_session(master: str | None = "local[*]", shuffle_partitions: int | None = None,
                   app_name: str = "tributary", **conf: str) -> SparkSession:
    """Build (or reuse) a session configured the way the jobs expect.

    UTC session time, adaptive execution with skew-join handling, and no web UI.
    ``master=None`` leaves the master to ``spark-submit``. Without ``shuffle_partitions``
    the cluster's own setting holds; size it to the data (AQE coalesces small partitions).
    Extra Spark settings may be passed as keyword arguments with dots written as
    double underscores, e.g. ``spark__driver__memory="8g"``.
    """
    builder = SparkSession.builder
    if master is not None:
        builder = builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every job states its times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder, shared by all executors, where jobs keep checkpoints and outputs.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (or one set with ``SparkContext.setCheckpointDir``). Only a local-mode
    session without one gets a fresh temporary folder, because there every
    task runs on this machine.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path below the shared folder for one job run."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Several later steps can then use the rows without computing them again, and
    a lost executor costs no more than re-reading files.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a scan at least ``min_partitions`` partitions (default: the cluster's parallelism).

    A table stored as one Parquet row group reads as a single partition, which
    leaves all but one core idle during CPU-heavy parsing or tokenizing. Such
    small inputs are redistributed round-robin; an input that already has
    enough partitions - any large table - is returned unchanged, so no
    shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
