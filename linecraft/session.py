"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(app_name: str = "linecraft", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session tuned for these jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time, and splits skewed join partitions (a hot carrier or a hot
    word may hold a large share of all rows).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def fresh_folder(root: str, prefix: str) -> str:
    """A new, unique folder name under ``root`` (not created)."""
    return os.path.join(root, f"{prefix}-{uuid.uuid4().hex[:12]}")


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate tables, which driver and executors share.

    Only a local session may leave ``spark.checkpoint.dir`` unset; it gets a folder of its own.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="linecraft-")
    return root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read from there.

    Steps that use it several times then do not compute it again, a lost executor
    costs no earlier work, and Spark knows its true size when it picks a join.
    """
    path = fresh_folder(shared_root(df.sparkSession), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
