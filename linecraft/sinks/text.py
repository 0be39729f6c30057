"""Text and table sinks.  Every writer refuses to overwrite an existing output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_key_values(df: DataFrame, path: str, key: str, value: str | Column,
                     order: Sequence[Column | str] | None = None) -> None:
    """Headerless ``key<TAB>value`` part files, in key order unless ``order`` is given.

    The global sort range-partitions the rows, so part files read in name
    order give the rows in order; no single task receives the whole result.
    Keys are written verbatim (empty keys and quotes included), which a CSV
    writer would not do.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    ordered = df.orderBy(*(order if order is not None else [F.asc(key)]))
    (ordered.select(F.concat(F.col(key), F.lit("\t"), value_col.cast("string")).alias("value"))
     .write.mode("errorifexists").text(path))


def require_new(spark: SparkSession, out: str) -> None:
    """Fail before any work if the output folder ``out`` exists."""
    path = spark._jvm.org.apache.hadoop.fs.Path(out)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise FileExistsError(f"output folder {out} exists")


def write_report(report: DataFrame, path: str) -> None:
    """A ranked report ``(line_no, line)`` as one text file in line order.

    Reports are a handful of lines (headings plus top-k rows), so one part file.
    """
    (report.coalesce(1).sortWithinPartitions("line_no").select("line")
     .write.mode("errorifexists").text(path))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """A Parquet table; fails if the folder exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
