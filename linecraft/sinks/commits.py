"""A minimal commit log for tables that grow run after run.

A run writes its output under ``<state>/runs/<run_id>/`` and publishes it by
creating the marker ``<state>/commits/<seq>``, which holds the run id.  Only
one writer can create a marker, so a sequence number is published once.  Readers only
look at runs with a marker, so a run stopped at any point leaves nothing
visible and the next run simply starts over under a new run id.  Markers go
through Hadoop's FileSystem API, so the state folder may live on any store
the cluster mounts (the folder named by ``spark.checkpoint.dir``, say).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Commit:
    seq: int
    run_id: str


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def commits(spark: SparkSession, state: str) -> list[Commit]:
    """Committed runs, oldest first."""
    fs, p = _fs(spark, f"{state}/commits")
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        run_id = _marker_text(spark, fs, status.getPath()) if name.isdigit() else ""
        if run_id:
            out.append(Commit(int(name), run_id))
    return sorted(out, key=lambda c: c.seq)


def _marker_text(spark: SparkSession, fs, path) -> str:
    stream = fs.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def run_path(state: str, run_id: str, part: str) -> str:
    return f"{state}/runs/{run_id}/{part}"


def commit(spark: SparkSession, state: str, run_id: str, seq: int) -> bool:
    """Publish a run; False when another run already took sequence number ``seq``."""
    fs, p = _fs(spark, f"{state}/commits")
    fs.mkdirs(p)
    if any(c.seq == seq for c in commits(spark, state)):
        return False
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{state}/commits/{seq:010d}")
    # An empty marker is left by a writer that stopped while publishing; its run counts as not published.
    unfinished = fs.exists(marker) and fs.getFileStatus(marker).getLen() == 0
    try:
        stream = fs.create(marker, bool(unfinished))
    except Py4JJavaError:
        if fs.exists(marker):
            return False
        raise
    stream.writeBytes(run_id)
    stream.close()
    return True


def committed_union(spark: SparkSession, state: str, part: str, schema: str) -> DataFrame:
    """Union of ``part`` over all committed runs (empty with ``schema`` if none)."""
    paths = [run_path(state, c.run_id, part) for c in commits(spark, state)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest(spark: SparkSession, state: str, part: str, schema: str) -> DataFrame:
    """``part`` of the newest committed run (empty with ``schema`` if none)."""
    done = commits(spark, state)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(run_path(state, done[-1].run_id, part))


def mark_base(spark: SparkSession, state: str, run_id: str, seq: int) -> bool:
    """Publish a compacted base holding every version up to ``seq``."""
    fs, p = _fs(spark, f"{state}/bases")
    fs.mkdirs(p)
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{state}/bases/{seq:010d}_{run_id}")
    return bool(fs.createNewFile(marker))


def latest_base(spark: SparkSession, state: str) -> Commit | None:
    """The newest published base, if any."""
    fs, p = _fs(spark, f"{state}/bases")
    if not fs.exists(p):
        return None
    found = []
    for status in fs.listStatus(p):
        seq, _, run_id = status.getPath().getName().partition("_")
        if seq.isdigit() and run_id:
            found.append(Commit(int(seq), run_id))
    return max(found, key=lambda c: c.seq) if found else None
