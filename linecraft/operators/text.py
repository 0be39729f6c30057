"""Words and adjacent pairs over a landed corpus (one row per line).

No operator folds case, and no pair crosses a line.  Lines are identified by
``(file_name, byte_offset)``, never by their text, so repeated lines count
each time.  Token arrays are built in-row, so tokenizing never shuffles; the
only shuffles are the aggregations, and those are combined map-side first.
Hot words such as 'the' therefore cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linecraft.functions import clean_token, path_segment, tokens
from linecraft.session import stored

LINE_ID = ("file_name", "byte_offset")
SUPPORT_MIN_TOTAL = 150  # bigrams a first word must start to be scored
TOP_K = 100


def _adjacent(arr: Column) -> Column:
    """Array of ``struct(word, neighbor)`` for consecutive elements of ``arr``."""
    m = F.greatest(F.size(arr) - 1, F.lit(0))
    return F.zip_with(F.slice(arr, 1, m), F.slice(arr, 2, m),
                      lambda a, b: F.struct(a.alias("word"), b.alias("neighbor")))


def tokenize(lines: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, pos, token)``: raw tokens with their 0-based position."""
    return lines.select(*LINE_ID, F.posexplode(tokens("line")).alias("pos", "token"))


def word_count(lines: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of each raw token."""
    return (lines.select(F.explode(tokens("line")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def source_of(file_name: Column | str) -> Column:
    """The corpus source: second '/'-separated segment of the file name, else null."""
    return path_segment(file_name, 1)


def word_count_by_source(lines: DataFrame) -> DataFrame:
    """``(source, word, n)``: raw token occurrences per source folder."""
    return (lines.select(source_of("file_name").alias("source"), F.explode(tokens("line")).alias("word"))
            .groupBy("source", "word").agg(F.count(F.lit(1)).alias("n")))


def bigram_counts(lines: DataFrame) -> DataFrame:
    """``(word, neighbor, n)``: each raw token followed by the next on its line."""
    toks = lines.select(tokens("line").alias("t"))
    return (toks.select(F.inline(_adjacent(F.col("t"))))
            .groupBy("word", "neighbor").agg(F.count(F.lit(1)).alias("n")))


def bigram_relative_frequency(lines: DataFrame) -> DataFrame:
    """Raw bigrams relative to all bigrams their first token starts.

    The pair counts are stored once; the totals are summed from them, not from the text.
    """
    counts = stored(bigram_counts(lines), "bigram-counts")
    return (counts.join(counts.groupBy("word").agg(F.sum("n").alias("total")), "word")
            .select("word", "neighbor", "n", "total",
                    (F.col("n").cast("double") / F.col("total")).alias("rf")))


def best_neighbor(counts: DataFrame) -> DataFrame:
    """Per word, the neighbor with the largest n (ties to the smallest neighbor).

    One aggregation computes both the total and the arg-max, as
    ``min(struct(-n, neighbor, n))``, so nothing is joined back.
    """
    best = (counts.groupBy("word")
            .agg(F.sum("n").alias("total"),
                 F.min(F.struct((-F.col("n")).alias("k"), F.col("neighbor"), F.col("n"))).alias("b")))
    return best.select("word", F.col("b.neighbor").alias("neighbor"), F.col("b.n").alias("n"), "total",
                       (F.col("b.n").cast("double") / F.col("total")).alias("rf"))


def most_likely_next_word(lines: DataFrame) -> DataFrame:
    """``(word, neighbor, n, total, rf)``: the most frequent follower of each raw token."""
    return best_neighbor(bigram_counts(lines))


def clean_array(line: str = "line") -> Column:
    return F.transform(tokens(line), clean_token)


def clean_tokens(lines: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, pos, token)``: cleaned tokens; rejected ones leave a gap."""
    return (lines.select(*LINE_ID, F.posexplode(clean_array()).alias("pos", "token"))
            .where(F.col("token") != ""))


def clean_word_count(lines: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of each cleaned token."""
    return (lines.select(F.explode(clean_array()).alias("word"))
            .where(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def clean_bigram_counts(lines: DataFrame) -> DataFrame:
    """``(word, neighbor, n)``: adjacent accepted tokens; a rejected token breaks the chain."""
    toks = lines.select(clean_array().alias("t"))
    return (toks.select(F.inline(_adjacent(F.col("t"))))
            .where((F.col("word") != "") & (F.col("neighbor") != ""))
            .groupBy("word", "neighbor").agg(F.count(F.lit(1)).alias("n")))


def supported_percent(counts: DataFrame, min_total: int = SUPPORT_MIN_TOTAL) -> DataFrame:
    """``(word, neighbor, n, total, pct)`` for first words starting at least ``min_total`` pairs.

    The threshold filters the per-word totals before the join, so it never
    changes a total, and the join only carries well-supported words.
    """
    totals = counts.groupBy("word").agg(F.sum("n").alias("total")).where(F.col("total") >= min_total)
    return (counts.join(totals, "word")
            .select("word", "neighbor", "n", "total",
                    (F.col("n").cast("double") * 100 / F.col("total")).alias("pct")))


def supported_bigram_percent(lines: DataFrame, min_total: int = SUPPORT_MIN_TOTAL) -> DataFrame:
    """Cleaned pairs scored against their first word's pair total, from pair counts stored once."""
    return supported_percent(stored(clean_bigram_counts(lines), "bigram-counts"), min_total)


def top_percent_labels(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(rank, label, pct)``: the k best pairs by pct, then label, both descending."""
    label = F.format_string("%s %s(%d/%d)", "word", "neighbor", "n", "total")
    top = (scored.select(label.alias("label"), "pct")
           .orderBy(F.desc("pct"), F.desc("label")).limit(k))
    return top.select(F.row_number().over(Window.orderBy(F.desc("pct"), F.desc("label")))
                      .cast("int").alias("rank"), "label", "pct")


def top_bigrams(lines: DataFrame, k: int = TOP_K, min_total: int = SUPPORT_MIN_TOTAL) -> DataFrame:
    """The k most predictable cleaned pairs among well-supported first words."""
    return top_percent_labels(supported_bigram_percent(lines, min_total), k)


def distinct_words_estimate(lines: DataFrame, rsd: float = 0.007) -> DataFrame:
    """``(source, tokens, distinct_est)`` per source plus a corpus row with null source.

    HyperLogLog++ sketches merge across tasks, so the distinct estimate never
    gathers a vocabulary in one place.  rsd 0.007 gives 2^15 registers, a
    relative standard error of about 0.6%, so a 3% error is about five
    standard deviations away; each halving of rsd quadruples the sketch.
    """
    toks = lines.select(source_of("file_name").alias("source"), F.explode(tokens("line")).alias("w"))
    # A file outside any source folder counts in the total alone.
    return (toks.rollup("source")
            .agg(F.count(F.lit(1)).alias("tokens"),
                 F.approx_count_distinct("w", rsd).alias("distinct_est"), F.grouping_id().alias("level"))
            .where("level = 1 or source is not null").drop("level"))


def frequent_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """``(word, n_est)``: tokens making up at least ``share`` of all token occurrences.

    Counts are exact (a two-phase aggregation) and the corpus size is a scalar
    subquery, so the threshold is applied without moving any group.
    """
    counts = word_count(lines)
    total = lines.select(F.sum(F.size(tokens("line"))).alias("N")).scalar()
    return (counts.where(F.col("n") >= F.lit(share) * total)
            .select("word", F.col("n").alias("n_est")))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(file_name, rank, word, n, files, score)``: the ``k`` words that most set each file apart.

    A word scores its count in the file times the log of all files over those holding it, to six
    decimals; words found in every file score nothing and never appear.
    """
    words = lines.select("file_name", F.explode(clean_array()).alias("word")).where(F.col("word") != "")
    counts = stored(words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n")), "file-words")
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.select("file_name").distinct().count()
    score = F.round(F.col("n") * F.log(F.lit(float(all_files)) / F.col("files")), 6)
    scored = counts.join(held, "word").withColumn("score", score).where(F.col("score") > 0)
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("file_name", "rank", "word", "n", "files", "score")
