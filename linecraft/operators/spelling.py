"""Probable misspellings among counted words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spelling_variants(words: DataFrame, times: int = 10, least_length: int = 5) -> DataFrame:
    """``(word, n, meant, n_meant)``: words that are one slip away from a word at least ``times`` as frequent.

    ``words`` has ``word`` and ``n``.  A slip adds, leaves out or replaces one character or swaps two
    neighbours.  ``word`` has ``least_length`` characters or more; ``meant`` is the most frequent word one slip away, of equals the
    smallest.

    Words are never compared all with all.  Two words one slip apart are equal once each lost at most one
    character, so words meet only where such a shortened form is the same, and few words share one.
    """
    def shortened(side: DataFrame) -> DataFrame:
        lost = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.struct(
            F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word"))).alias("form"), i.alias("at"), F.substring("word", i, F.lit(1)).alias("lost")))
        whole = F.array(F.struct(F.col("word").alias("form"), F.lit(0).alias("at"), F.lit("").alias("lost")))
        return side.select("word", "n", F.inline(F.concat(whole, lost)))

    # Frequent enough for a word seen once, and long enough to be a slip away.
    meant = shortened(words.where((F.col("n") >= times) & (F.length("word") >= least_length - 1)))
    meant = meant.select("form", F.col("word").alias("meant"), F.col("n").alias("n_meant"), F.col("at").alias("at_meant"), F.col("lost").alias("lost_meant"))
    one_more = (F.col("at") == 0) != (F.col("at_meant") == 0)
    replaced = (F.col("at") > 0) & (F.col("at") == F.col("at_meant"))
    swapped = (F.col("at") > 0) & (F.col("at_meant") > 0) & (F.abs(F.col("at") - F.col("at_meant")) == 1) & (F.col("lost") == F.col("lost_meant"))
    pairs = (shortened(words.where(F.length("word") >= least_length)).join(meant, "form")
             .where((F.col("n_meant") >= F.col("n") * times) & (F.col("word") != F.col("meant")) & (one_more | replaced | swapped)))
    best = pairs.groupBy("word", "n").agg(F.min(F.struct((-F.col("n_meant")).alias("less"), "meant")).alias("best"))
    return best.select("word", "n", "best.meant", (-F.col("best.less")).alias("n_meant"))
