"""Recurring phrases of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.operators.text import clean_array
from linecraft.session import stored


def word_runs(lines: DataFrame) -> DataFrame:
    """``(run, n)``: cleaned words in a row, joined by spaces, and how often they stand so between two rejected tokens or line ends."""
    # A rejected token is '', so it leaves two spaces, and no cleaned token holds a space.
    runs = lines.select(F.array_join(clean_array(), " ").alias("line")).select(F.explode(F.split("line", " {2,}")).alias("run"))
    return runs.select(F.trim("run").alias("run")).where(F.contains("run", F.lit(" "))).groupBy("run").agg(F.count("*").alias("n"))


def frequent_phrases(lines: DataFrame, least: int = 20) -> DataFrame:
    """``(phrase, words, n)``: every phrase of two or more cleaned words in a row that occurs ``least`` times, however long.

    Equal runs of words are counted once, with their number, so repeated lines cost no more than
    one.  A phrase can only be frequent if its first and last parts are.  So each step takes the
    places where frequent phrases of ``size`` words start, and joins two of them that overlap or touch to phrases of up to
    twice that size; the number of steps grows with the logarithm of the longest phrase.
    """
    runs = stored(word_runs(lines).select(F.monotonically_increasing_id().alias("id"), F.split("run", " ").alias("words"), "n"), "runs")
    places = runs.select("id", "words", "n", F.sequence(F.lit(0), F.size("words") - 1).alias("starts"))
    found, size = [], 1
    while True:
        # Starts are in order, so partners of one start are among the next ``size``.
        partners = lambda start, i: F.filter(F.slice("starts", i + 2, size), lambda other: other <= start + size)
        spans = F.flatten(F.transform("starts", lambda start, i: F.transform(partners(start, i), lambda other: F.struct(start.alias("start"), (other - start + size).alias("length")))))
        spans = places.select("id", "words", "n", F.inline(spans))
        phrases = spans.select("id", "start", "n", "length", F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ").alias("phrase"))
        found.append(stored(phrases.groupBy("phrase", F.col("length").alias("words")).agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases"))
        size *= 2
        longest = found[-1].where(F.col("words") == size).select("phrase")
        if longest.isEmpty():
            break
        starts = phrases.where(F.col("length") == size).join(longest, "phrase").groupBy("id").agg(F.sort_array(F.collect_list("start")).alias("starts"))
        places = stored(runs.join(starts, "id").select("id", "words", "n", "starts"), "places")
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every
