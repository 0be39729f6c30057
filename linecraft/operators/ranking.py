"""Top/bottom-k selection and ranked text reports.

A single global best uses ``orderBy(...).limit(k)``, which Spark plans as
TakeOrderedAndProject: every task keeps only its k best rows, so the final
merge sees k rows per task whatever the input size.  Top and bottom k, and
top-k per group, use a ``row_number`` window filtered to ``<= k``, which
Spark turns into a WindowGroupLimit that trims each group before and after
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linecraft.functions import format_double


def extremes(df: DataFrame, score: str, key: str, k: int = 3,
             sides: tuple[str, str] = ("highest", "lowest")) -> DataFrame:
    """``(side, rank, key, score)``: the k highest descending, then the k lowest ascending.

    Ties rank the smaller key first on both sides.  With fewer than k rows a
    side holds as many rows as exist, and a key may appear on both sides.
    Both sides come from one pass: each row is emitted once per side with a
    side-specific sort key, and a ``row_number`` window by side keeps k rows
    per side in every task before its shuffle.
    """
    both = df.select(key, score, F.inline(F.array(
        F.struct(F.lit(sides[0]).alias("side"), (-F.col(score)).alias("_order")),
        F.struct(F.lit(sides[1]).alias("side"), F.col(score).alias("_order")))))
    w = Window.partitionBy("side").orderBy(F.asc("_order"), F.asc(key))
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("side", F.col("rank").cast("int").alias("rank"), key, score))


def grouped_extremes(df: DataFrame, group: str, score: str, key: str, k: int = 3,
                     sides: tuple[str, str] = ("highest", "lowest"), carry: Sequence[str] = ()) -> DataFrame:
    """``extremes`` within each group: ``(group, side, rank, key, score, *carry)``, in one pass."""
    both = df.select(group, key, score, *carry, F.inline(F.array(
        F.struct(F.lit(sides[0]).alias("side"), (-F.col(score)).alias("_order")),
        F.struct(F.lit(sides[1]).alias("side"), F.col(score).alias("_order")))))
    w = Window.partitionBy(group, "side").orderBy(F.asc("_order"), F.asc(key))
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(group, "side", F.col("rank").cast("int").alias("rank"), key, score, *carry))


def arg_max(df: DataFrame, score: str, key: str) -> DataFrame:
    """The row with the largest score; a tie goes to the smallest key.  No row if empty."""
    return df.orderBy(F.desc(score), F.asc(key)).limit(1)


def report_lines(ranked: DataFrame, headings: Sequence[tuple[str, str]], key: str,
                 value_text: str) -> DataFrame:
    """A text report ``(line_no, line)``: each heading, then its side's ``key<TAB>value`` rows.

    ``ranked`` carries ``side`` and ``rank`` columns (a top-k result, so a
    handful of rows); ``headings`` lists ``(side, heading)`` in report order.
    The ranked rows are read once, and numbering the few lines runs in one task.
    """
    spark = ranked.sparkSession
    heads = spark.createDataFrame([(2 * i, 0, h) for i, (_, h) in enumerate(headings)],
                                  "section int, rank int, line string")
    section = F.lit(None).cast("int")
    for i, (side, _) in enumerate(headings):
        section = F.when(F.col("side") == side, F.lit(2 * i + 1)).otherwise(section)
    rows = ranked.select(section.alias("section"), F.col("rank").cast("int").alias("rank"),
                         F.concat(F.col(key), F.lit("\t"), F.col(value_text)).alias("line"))
    allrows = heads.unionByName(rows.where(F.col("section").isNotNull()))
    w = Window.orderBy("section", "rank")
    return allrows.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def double_text(df: DataFrame, score: str, name: str = "value_text") -> DataFrame:
    """Adds the JVM decimal text of a double score."""
    return df.withColumn(name, format_double(F.col(score)))
