"""Ranking stored ``key<TAB>value`` result files, one ranking per file.

Result files sit at ``results/<kind>/<run>/part-...``: kind 'carrier' holds
on-time rates, 'airport' mean taxi times and 'reason' cancellation counts.
Per-file top-k uses a filtered ``row_number`` window, which Spark executes
with a group limit before the shuffle, so a huge file sends only k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linecraft.functions import path_segment
from linecraft.operators.ranking import grouped_extremes

CARRIER_HEADINGS = ("The highest probability for being on schedule:",
                    "The lowest probability for being on schedule:")
AIRPORT_HEADINGS = ("The longest average taxi time per flight:",
                    "The shortest average taxi time per flight:")
REASON_HEADING = "The most common reason for flight cancellations:"


def kind_of(file_name: str = "file_name") -> F.Column:
    """The result kind: the second '/'-separated segment of the path."""
    return path_segment(file_name, 1)


def score_file_extremes(rows: DataFrame, k: int = 3) -> DataFrame:
    """``(file_name, side, rank, key, value)`` for carrier and airport files."""
    ranked = rows.where(kind_of().isin("carrier", "airport"))
    return grouped_extremes(ranked, "file_name", "value", "key", k, ("highest", "lowest"))


def score_file_top_key(rows: DataFrame) -> DataFrame:
    """``(file_name, key, n)``: per reason file, the key with the largest count (ties: smallest key)."""
    best = (rows.where(kind_of() == "reason").groupBy("file_name")
            .agg(F.min(F.struct((-F.col("value")).alias("k"), "key", "value_text", "value")).alias("b")))
    return best.select("file_name", F.col("b.key").alias("key"), F.col("b.value").cast("long").alias("n"))


def score_file_reports(lines: DataFrame, rows: DataFrame, k: int = 3) -> DataFrame:
    """``(file_name, line_no, line)``: the text report of each stored result file.

    Ranked lines are ``key<TAB>value`` with the value text as stored.  Every
    file of a known kind gets its headings, even with no readable row.
    """
    files = lines.select("file_name", kind_of().alias("kind")).where(
        F.col("kind").isin("carrier", "airport", "reason")).distinct()
    heads = files.select("file_name", F.inline(
        F.when(F.col("kind") == "carrier", F.array(
            F.struct(F.lit(0).alias("section"), F.lit(CARRIER_HEADINGS[0]).alias("line")),
            F.struct(F.lit(2).alias("section"), F.lit(CARRIER_HEADINGS[1]).alias("line"))))
        .when(F.col("kind") == "airport", F.array(
            F.struct(F.lit(0).alias("section"), F.lit(AIRPORT_HEADINGS[0]).alias("line")),
            F.struct(F.lit(2).alias("section"), F.lit(AIRPORT_HEADINGS[1]).alias("line"))))
        .otherwise(F.array(F.struct(F.lit(0).alias("section"), F.lit(REASON_HEADING).alias("line"))))))
    heads = heads.select("file_name", "section", F.lit(0).alias("rank"), "line")
    ranked = rows.where(kind_of().isin("carrier", "airport"))
    sides = grouped_extremes(ranked, "file_name", "value", "key", k, ("highest", "lowest"), carry=["value_text"])
    side_rows = sides.select("file_name", F.when(F.col("side") == "highest", 1).otherwise(3).alias("section"),
                             "rank", F.concat("key", F.lit("\t"), "value_text").alias("line"))
    top = (rows.where(kind_of() == "reason").groupBy("file_name")
           .agg(F.min(F.struct((-F.col("value")).alias("k"), "key", "value_text")).alias("b"))
           .select("file_name", F.lit(1).alias("section"), F.lit(1).alias("rank"),
                   F.concat(F.col("b.key"), F.lit("\t"), F.col("b.value_text")).alias("line")))
    allrows = heads.unionByName(side_rows).unionByName(top)
    w = Window.partitionBy("file_name").orderBy("section", "rank")
    return allrows.select("file_name", F.row_number().over(w).cast("int").alias("line_no"), "line")
