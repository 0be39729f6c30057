"""Headerless ``key<TAB>value`` result files read back as typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions import parse_double


def read_key_values(lines: DataFrame, value_type: str = "double") -> DataFrame:
    """Landed result-file lines as ``(file_name, byte_offset, key, value, value_text)``.

    key is the text before the first tab, kept exactly (it may be empty or hold
    spaces, quotes or combining marks); value is the text after it up to any
    next tab, read as a double.  Lines without a tab or a readable value give
    no row.  ``value_text`` keeps the value as written, for reports.
    ``value_type`` casts the value (``"bigint"`` for stored counts).
    """
    parts = F.split(F.col("line"), "\t", -1)
    rows = lines.select(
        "file_name", "byte_offset",
        F.get(parts, 0).alias("key"),
        F.get(parts, 1).alias("value_text"),
    ).where(F.col("value_text").isNotNull())
    return (rows.withColumn("value", parse_double(F.col("value_text")))
            .where(F.col("value").isNotNull())
            .withColumn("value", F.col("value").cast(value_type))
            .select("file_name", "byte_offset", "key", "value", "value_text"))


def read_key_value_files(spark, *paths: str, value_type: str = "double") -> DataFrame:
    """``key<TAB>value`` text files (or folders of part files) as typed rows."""
    from linecraft.sources.landed import read_text_files
    return read_key_values(read_text_files(spark, *paths), value_type)
