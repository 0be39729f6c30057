"""Fold micro-batches of landed files into a stored running aggregate.

The stream reads landed line tables from a landing folder with Spark's file
source, which records in its checkpoint which files each micro-batch took
and never splits a file across batches.  Every batch is handed to
``foreachBatch``, where batch-level logic that needs whole files (such as
skipping each file's header) runs as ordinary DataFrame code.  Its
contribution is merged into the running aggregate (a two-phase aggregation
on the group keys) and published as the next version with the commit log of
``linecraft.sinks.commits``, using ``batch_id + 1`` as the sequence number.
A batch replayed after a failure finds its version already published and
is skipped, so each file counts exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linecraft.sinks import commits as log
from linecraft.sources import LINE_SCHEMA


def landed_lines_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed line tables (Parquet) arriving in ``landing``, as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def fold_stream(stream: DataFrame, state: str, checkpoint: str,
                delta: Callable[[DataFrame], DataFrame], keys: Sequence[str], sums: Sequence[str],
                state_schema: str, side_outputs: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
                prepare: Callable[[DataFrame], DataFrame] | None = None,
                available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that keeps ``sum(sums) by keys`` of ``delta(batch)`` in ``state``.

    ``side_outputs`` are written per batch next to the version (quarantined
    lines, for instance).  Both they and ``delta`` get ``prepare(batch)`` if it is given: the few rows of
    a batch that they need, which are kept until both are written.  With ``available_now`` the stream processes what
    has landed and stops; otherwise it triggers every ``processing_time``.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        seq = batch_id + 1
        if any(c.seq == seq for c in log.commits(spark, state)):
            return
        run_id = log.new_run_id()
        if prepare:
            batch = prepare(batch).persist()
        try:
            previous = log.latest(spark, state, "data", state_schema)
            merged = (previous.unionByName(delta(batch).select(*keys, *sums))
                      .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]))
            merged.write.mode("errorifexists").parquet(log.run_path(state, run_id, "data"))
            for name, fn in (side_outputs or {}).items():
                fn(batch).write.mode("errorifexists").parquet(log.run_path(state, run_id, name))
        finally:
            if prepare:
                batch.unpersist()
        if not log.commit(spark, state, run_id, seq):
            raise RuntimeError(f"version {seq} was published by another writer")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def add_counts(stream: DataFrame, state: str, checkpoint: str, count: Callable[[DataFrame], DataFrame],
               keys: Sequence[str], schema: T.StructType, compact_every: int = 20,
               available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that publishes ``count(batch)`` (``keys`` and ``n``) of each batch as a version of its own.

    Earlier counts are neither read nor written again, so a batch costs what it holds.  Every
    ``compact_every`` versions all counts are summed into a base, so readers never sum more than that
    many versions.  Read with ``summed_counts``.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        seq = batch_id + 1
        if any(c.seq == seq for c in log.commits(spark, state)):
            return
        run_id = log.new_run_id()
        count(batch).select(*keys, "n").write.mode("errorifexists").parquet(log.run_path(state, run_id, "added"))
        if not log.commit(spark, state, run_id, seq):
            raise RuntimeError(f"version {seq} was published by another writer")
        if seq % compact_every == 0:
            base_id = log.new_run_id()
            summed_counts(spark, state, keys, schema).write.mode("errorifexists").parquet(log.run_path(state, base_id, "summed"))
            log.mark_base(spark, state, base_id, seq)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def summed_counts(spark: SparkSession, state: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Each group's count over all published versions: the newest base plus the versions after it."""
    base = log.latest_base(spark, state)
    paths = [] if base is None else [log.run_path(state, base.run_id, "summed")]
    paths += [log.run_path(state, c.run_id, "added") for c in log.commits(spark, state) if base is None or c.seq > base.seq]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).groupBy(*keys).agg(F.sum("n").alias("n"))


def latest_values(spark: SparkSession, state: str, keys: list[str], schema) -> DataFrame:
    """Each group's latest published value: the newest base plus the deltas after it."""
    base = log.latest_base(spark, state)
    parts = []
    if base is not None:
        parts.append(spark.read.schema(schema).parquet(log.run_path(state, base.run_id, "base"))
                     .withColumn("_seq", F.lit(base.seq)))
    for c in log.commits(spark, state):
        if base is None or c.seq > base.seq:
            parts.append(spark.read.schema(schema).parquet(log.run_path(state, c.run_id, "data"))
                         .withColumn("_seq", F.lit(c.seq)))
    if not parts:
        return spark.createDataFrame([], schema)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = union.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_seq")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def current(spark: SparkSession, state: str, state_schema: str) -> DataFrame:
    """The latest published running aggregate."""
    return log.latest(spark, state, "data", state_schema)


def side_output(spark: SparkSession, state: str, name: str, schema: str) -> DataFrame:
    """A side output accumulated over all published versions."""
    return log.committed_union(spark, state, name, schema)
