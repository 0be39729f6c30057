"""Landed line tables: one row per line of a landed text file.

Layout: ``file_name`` (path of the landed file), ``byte_offset`` (offset of
the line's first byte, UTF-8, one byte per line break), ``line`` (text
without its terminator) and ``landed_at`` (arrival time of the whole file).
``(file_name, byte_offset)`` identifies a line; line texts repeat, and every
row counts, so no operator ever de-duplicates by text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("byte_offset", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_landed_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """One or more Parquet line tables (files or folders) read as one bag of lines.

    Several inputs act as UNION ALL.  The schema is fixed, so nothing is inferred.
    """
    if not paths:
        raise ValueError("at least one input path is required")
    return spark.read.schema(LINE_SCHEMA).parquet(*paths)


def read_text_files(spark: SparkSession, *paths: str) -> DataFrame:
    """UTF-8 text files (or folders of them) as a landed line table.

    A line ends at a line feed, a carriage return, or both together.  ``byte_offset`` counts
    all bytes before the line, line ends and a byte order mark included; ``landed_at`` is the file's
    modification time.  Spark splits large files: offsets are summed within each split, and a
    first pass over the files gives the bytes before every split.
    """
    if not paths:
        raise ValueError("at least one input path is required")
    files = spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_size"), F.col("_metadata.file_modification_time").alias("landed_at"), "value")
    splits = files.groupBy("file_name", "split", "file_size").agg(F.sum(F.octet_length("value") + 1).alias("size"))
    in_file = Window.partitionBy("file_name")
    earlier = F.sum("size").over(in_file.orderBy("split")) - F.col("size")
    # The reader drops a byte order mark; the file is then longer than its lines.
    mark = F.when(F.col("file_size") - F.sum("size").over(in_file) >= 2, 3).otherwise(0)
    starts = splits.select("file_name", "split", (earlier + mark).alias("start"))
    ends_in_return = F.col("value").endswith("\r")
    body = F.when(ends_in_return, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    parts = files.select("file_name", "split", "landed_at", F.monotonically_increasing_id().alias("nth"), ends_in_return.cast("int").alias("extra"),
                         F.split(body, "\r", -1).alias("lines"))
    lines = parts.select("file_name", "split", "landed_at", "nth", "extra", F.size("lines").alias("n"), F.posexplode("lines").alias("pos", "line"))
    size = F.octet_length("line") + 1 + F.when(F.col("pos") == F.col("n") - 1, F.col("extra")).otherwise(0)
    before = Window.partitionBy("file_name", "split").orderBy("nth", "pos").rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.withColumn("before", F.coalesce(F.sum(size).over(before), F.lit(0)))
    return (placed.join(starts, ["file_name", "split"])
            .select("file_name", (F.col("start") + F.col("before")).cast("long").alias("byte_offset"), "line", "landed_at"))


def spread(lines: DataFrame) -> DataFrame:
    """Spread a line table over all task slots when its scan yields far fewer splits.

    Per-line work (tokenizing, regex cleaning, per-line word counts) is CPU
    bound; a table stored as one row group would otherwise run in one
    task.  The shuffle pays only if it gives at least four times the tasks.
    """
    slots = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() * 4 > slots:
        return lines
    return lines.repartition(slots)


def read_lines_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` line table, spread over the task slots."""
    return spread(read_table(spark, folder, name))


def landed_before(lines: DataFrame, when: str) -> Column:
    """``landed_at < when``, with ``when`` read in the column's own timestamp type.

    Line tables may store ``landed_at`` with or without a time zone; casting
    the cut-off to the column's type keeps the comparison independent of the
    session time zone.
    """
    kind = lines.schema["landed_at"].dataType
    return F.col("landed_at") < F.lit(when).cast(kind)
