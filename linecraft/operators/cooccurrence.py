"""Same-line word co-occurrence: pairs and stripes.

For one line, ``c(a)`` is how often word ``a`` occurs and ``L`` is the number
of kept words.  Pair counts are ``n(a, b) = Σ c(a)·c(b)`` over lines, for
different words; the marginal is ``total(a) = Σ c(a)·(L − c(a))``, which is
also the sum of ``n(a, ·)``, and ``rf = n / total``.

Scale notes:

* Words are counted per line in-row (``line_entries``), so the expansion
  works on distinct words per line, and repeated lines still count each time
  because a line is identified by ``(file_name, byte_offset)``.
* Pairs are summed within batches of lines before the shuffle, which then
  carries one row for each word of a batch with all its neighbors there.
* The marginals never expand pairs.
* The top-k query prunes words exactly before expanding: for word ``a``
  with ``best = c(a) · max c(b≠a)`` on each line, its best score lies between
  ``max(best) / total`` and ``Σ best / total``.  With ``τ`` the k-th largest
  lower bound, only words whose upper bound reaches ``τ`` can own a top-k
  pair (ties at the cut included), so only those are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linecraft.functions import ascii_words
from linecraft.operators.line_pairs import PARTS, one_row_per_word, pairs_of_lines
from linecraft.session import stored

LINE_ID = ("file_name", "byte_offset")
TOP_K = 100


def _entries(s: Column) -> Column:
    """Array of ``struct(word, c)`` from a sorted word array (callers drop lines with no words).

    Linear in the line length: each run of equal words becomes one entry
    whose count is the distance from its start to the next run's start.  No
    lambda refers to ``s`` itself, so the sort is never repeated per element.
    """
    n = F.size(s)
    prev = F.concat(F.array(F.lit(None).cast("string")), F.slice(s, 1, F.greatest(n - 1, F.lit(0))))
    first = F.zip_with(s, prev, lambda x, p: p.isNull() | (x != p))
    starts = F.filter(F.zip_with(F.sequence(F.lit(1), n), first,
                                 lambda i, f: F.when(f, i)),
                      lambda i: i.isNotNull())
    nexts = F.concat(F.slice(starts, 2, n), F.array(n + 1))
    counts = F.zip_with(starts, nexts, lambda a, b: b - a)
    return F.arrays_zip(F.array_distinct(s).alias("word"), counts.alias("c"))


def line_entries(lines: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, e, words)``: per-line word counts, lines with a kept word.

    The arrays come out of a one-row ``inline_outer`` (a Generate node), so
    later steps refer to them as plain columns: without that, the optimizer
    copies the whole array expression into every filter and projection that
    uses it and evaluates it several times per line.
    """
    with_s = lines.select(*LINE_ID, F.sort_array(ascii_words(F.col("line"))).alias("s"))
    row = F.struct(_entries(F.col("s")).alias("e"), F.size("s").alias("words"))
    return (with_s.select(*LINE_ID, F.inline_outer(F.array(row)))
            .where(F.col("words") > 0))


def line_words(lines: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, word, c, words)``: one row per line and distinct kept word."""
    le = line_entries(lines)
    return (le.select(*LINE_ID, F.explode("e").alias("x"), "words")
            .select(*LINE_ID, F.col("x.word").alias("word"), F.col("x.c").cast("int").alias("c"),
                    F.col("words").cast("int").alias("words")))


def _expand(entries: DataFrame) -> DataFrame:
    """``(word, neighbor, n)`` partial products for rows holding ``a`` and the line's ``e``."""
    pairs = (entries.select("a", F.explode("e").alias("b"))
             .where(F.col("a.word") != F.col("b.word")))
    return (pairs.select(F.col("a.word").alias("word"), F.col("b.word").alias("neighbor"),
                         (F.col("a.c").cast("long") * F.col("b.c")).alias("p"))
            .groupBy("word", "neighbor").agg(F.sum("p").alias("n")))


def neighbor_lists(lines: DataFrame) -> DataFrame:
    """``(word, neighbors, counts)``: each word with all words it shares lines with, and how often it meets each."""
    parts = lines.select(ascii_words("line")).mapInArrow(pairs_of_lines, PARTS)
    # Plain words hold no spaces; as one text they take half the room of an array in the shuffle.
    met = parts.select("word", F.array_join("neighbors", " ").alias("neighbors"), "counts").repartition("word")
    return _one_row_per_word(met.withColumn("neighbors", F.split("neighbors", " ", -1)))


def _one_row_per_word(parts: DataFrame) -> DataFrame:
    """Sums ``parts`` (word, neighbors, counts), which lie together by word."""
    return parts.sortWithinPartitions("word").mapInArrow(one_row_per_word, PARTS)


def _pair() -> Column:
    """The pairs of a ``neighbor_lists`` row, as columns ``neighbor`` and ``n``."""
    return F.inline(F.arrays_zip(F.col("neighbors").alias("neighbor"), F.col("counts").alias("n")))


def _total() -> Column:
    return F.aggregate("counts", F.lit(0).cast("long"), lambda acc, x: acc + x)


def cooccurrence_counts(lines: DataFrame) -> DataFrame:
    """``(word, neighbor, n)`` for every ordered pair of different words sharing a line."""
    return neighbor_lists(lines).select("word", _pair())


def pair_counts(lines: DataFrame) -> DataFrame:
    """``(word, neighbor, n)`` once for each pair, with ``word`` before ``neighbor``."""
    return cooccurrence_counts(lines).where("word < neighbor")


def both_ways(pairs: DataFrame) -> DataFrame:
    """``pairs`` (word, neighbor, n) and the same with the two words swapped."""
    swapped = F.struct(F.col("neighbor").alias("word"), F.col("word").alias("neighbor"), "n")
    return pairs.select(F.inline(F.array(F.struct("word", "neighbor", "n"), swapped)))


def cooccurrence_marginals(lines: DataFrame) -> DataFrame:
    """``(word, total)``: neighbor occurrences of each word, without expanding pairs."""
    le = line_entries(lines)
    return (le.select(F.explode("e").alias("a"), "words")
            .groupBy(F.col("a.word").alias("word"))
            .agg(F.sum(F.col("a.c").cast("long") * (F.col("words") - F.col("a.c"))).alias("total")))


def cooccurrence_relative_frequency(lines: DataFrame) -> DataFrame:
    """``(word, neighbor, n, total, rf)`` for every co-occurring pair.

    A word's total is summed from its own list, so nothing is joined.
    """
    return (neighbor_lists(lines).withColumn("total", _total()).select("word", "total", _pair())
            .select("word", "neighbor", "n", "total", (F.col("n").cast("double") / F.col("total")).alias("rf")))


def top_neighbor_per_word(lines: DataFrame) -> DataFrame:
    """``(word, neighbor, n, total, rf)``: each word's most frequent neighbor (ties to the smallest)."""
    order = F.zip_with("counts", "neighbors", lambda n, neighbor: F.struct((-n).alias("k"), neighbor.alias("neighbor")))
    best = neighbor_lists(lines).select("word", _total().alias("total"), F.array_min(order).alias("b"))
    return (best.select("word", F.col("b.neighbor").alias("neighbor"), (-F.col("b.k")).alias("n"), "total")
            .withColumn("rf", F.col("n").cast("double") / F.col("total")))


def stripes_from_counts(counts: DataFrame) -> DataFrame:
    """``(word, stripe)``: one neighbor-to-count map per word."""
    return (counts.groupBy("word")
            .agg(F.map_from_entries(F.collect_list(F.struct("neighbor", "n"))).alias("stripe")))


def cooccurrence_stripes(lines: DataFrame) -> DataFrame:
    """``(word, stripe)`` over a corpus; words with no neighbor have no row."""
    return neighbor_lists(lines).select("word", F.map_from_arrays("neighbors", "counts").alias("stripe"))


def stripe_total(stripe: Column) -> Column:
    """Sum of a stripe's counts."""
    return F.aggregate(F.map_values(stripe), F.lit(0).cast("long"), lambda acc, x: acc + x)


def _together(*stripes: DataFrame) -> DataFrame:
    union = stripes[0].select("word", "stripe")
    for s in stripes[1:]:
        union = union.unionByName(s.select("word", "stripe"))
    return union


def _merged_entries(stripes: DataFrame) -> DataFrame:
    """``(word, neighbor, n)`` summed over all stripes of a word."""
    return (stripes.select("word", F.explode("stripe").alias("neighbor", "n"))
            .groupBy("word", "neighbor").agg(F.sum("n").alias("n")))


def merge_stripes(*stripes: DataFrame) -> DataFrame:
    """``(word, stripe, total)``: entry-wise sums of the stripes of each word.

    The stripes of a word are brought together whole and summed there.
    """
    parts = _together(*stripes).select("word", F.map_keys("stripe").alias("neighbors"), F.map_values("stripe").alias("counts"))
    merged = _one_row_per_word(parts.repartition("word"))
    return merged.select("word", F.map_from_arrays("neighbors", "counts").alias("stripe"), _total().alias("total"))


def top_pairs_of_stripes(*stripes: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` pairs with the highest share in the merged ``stripes``, ranked like ``top_cooccurrence_pairs``.

    Exact: a word's best count lies between the largest entry of its stripes and the sum of each stripe's largest, so
    only words that can reach the k-th best share are merged.  Their counts stay one row per pair, so a
    frequent word never needs its whole map in one place.
    """
    union = _together(*stripes)
    largest = F.array_max(F.map_values("stripe"))
    stats = union.groupBy("word").agg(F.sum(stripe_total(F.col("stripe"))).alias("total"), F.max(largest).alias("lo"), F.sum(largest).alias("hi"))
    words = stored(_leading_words(_bounds(stats), k), "candidate-words")
    counts = _merged_entries(union.join(words.select("word"), "word", "left_semi")).join(words, "word")
    return _rank_top(counts.withColumn("rf", F.col("n").cast("double") / F.col("total")), k)


def word_associations(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(rank, word, neighbor, lines_word, lines_neighbor, lines_both, score)``: pairs that share lines most beyond chance.

    The score is the log-likelihood ratio of the pair's two-by-two table of lines, to three
    decimals, so words seen once or twice do not lead as they do by plain shares.
    """
    held = line_entries(lines).select(F.transform("e", lambda x: x["word"]).alias("ws"))
    total = held.count()
    alone = held.select(F.explode("ws").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("lines"))
    alone = stored(alone, "word-lines")
    # Words are sorted within a line: those after a word give each pair once.
    pairs = (held.select("ws", F.posexplode("ws").alias("at", "word"))
             .select("word", F.explode(F.expr("slice(ws, at + 2, size(ws))")).alias("neighbor")))
    both = pairs.groupBy("word", "neighbor").agg(F.count(F.lit(1)).alias("lines_both"))
    table = (both.join(alone.withColumnRenamed("lines", "lines_word"), "word")
             .join(alone.select(F.col("word").alias("neighbor"), F.col("lines").alias("lines_neighbor")), "neighbor"))
    a, b, ab, n = F.col("lines_word"), F.col("lines_neighbor"), F.col("lines_both"), F.lit(total)

    def cell(seen: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / n
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    score = 2 * (cell(ab, a, b) + cell(a - ab, a, n - b) + cell(b - ab, n - a, b) + cell(n - a - b + ab, n - a, n - b))
    wide = "decimal(18,0)"
    scored = table.where(ab.cast(wide) * n.cast(wide) > a.cast(wide) * b.cast(wide)).withColumn("score", F.round(score, 3))
    order = [F.desc("score"), F.asc("word"), F.asc("neighbor")]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "neighbor", "lines_word", "lines_neighbor", "lines_both", "score")


# Exact top-k with pruning -------------------------------------------------------

def word_bounds(le: DataFrame) -> DataFrame:
    """``(word, total, lower, upper)``: marginal and bounds on the word's best rf."""
    top2 = F.sort_array(F.transform("e", lambda x: x["c"]), asc=False)
    m1 = F.get(top2, 0)
    m2 = F.coalesce(F.get(top2, 1), F.lit(0))
    per = le.select(F.explode("e").alias("a"), "words", m1.alias("m1"), m2.alias("m2"))
    other = F.when(F.col("a.c") == F.col("m1"), F.col("m2")).otherwise(F.col("m1"))
    best = F.col("a.c").cast("long") * other
    stats = (per.groupBy(F.col("a.word").alias("word"))
             .agg(F.sum(F.col("a.c").cast("long") * (F.col("words") - F.col("a.c"))).alias("total"),
                  F.max(best).alias("lo"), F.sum(best).alias("hi")))
    return _bounds(stats)


def _bounds(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("total") > 0).select("word", "total",
                                                  (F.col("lo").cast("double") / F.col("total")).alias("lower"),
                                                  (F.col("hi").cast("double") / F.col("total")).alias("upper"))


def candidate_words(le: DataFrame, k: int) -> DataFrame:
    """``(word, total)`` of the words that may own one of the k best pairs."""
    return _leading_words(word_bounds(le), k)


def _leading_words(bounds: DataFrame, k: int) -> DataFrame:
    kth = bounds.orderBy(F.desc("lower")).limit(k).agg(F.min("lower").alias("tau"),
                                                       F.count(F.lit(1)).alias("m"))
    # With fewer than k words every word is a candidate.
    tau = kth.select(F.when(F.col("m") >= k, F.col("tau")).otherwise(F.lit(0.0))).scalar()
    return bounds.where(F.col("upper") >= tau).select("word", "total")


def _candidate_counts(lines: DataFrame, k: int) -> DataFrame:
    """``(word, neighbor, n, total)`` for the candidate words only.

    The candidates are stored first, so Spark knows their size in bytes and sends them to the line
    scan only if they fit under its broadcast threshold.
    """
    le = line_entries(lines)
    cands = stored(candidate_words(le, k), "candidate-words")
    rows = (le.select(F.explode("e").alias("a"), "e")
            .join(cands.select(F.col("word").alias("_w")), F.col("a.word") == F.col("_w"), "left_semi"))
    return _expand(rows).join(cands, "word")


def _rank_top(scored: DataFrame, k: int) -> DataFrame:
    order = [F.desc("rf"), F.desc("word"), F.desc("neighbor")]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "neighbor", "n", "total", "rf")


def top_cooccurrence_pairs(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(rank, word, neighbor, n, total, rf)``: the k pairs with the highest rf.

    Order: rf, then word, then neighbor, all descending.  Exact: pruning only
    skips words that cannot reach the k-th best score.
    """
    counts = _candidate_counts(lines, k)
    scored = counts.select("word", "neighbor", "n", "total",
                           (F.col("n").cast("double") / F.col("total")).alias("rf"))
    return _rank_top(scored, k)


def top_cooccurrence_stripes(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """The same k pairs as ``top_cooccurrence_pairs``, through one stripe per candidate word.

    Each candidate word's stripe is built, divided by its own total and
    flattened; the stripe total equals the word's marginal.
    """
    counts = _candidate_counts(lines, k).select("word", "neighbor", "n")
    stripes = stripes_from_counts(counts).withColumn("total", stripe_total(F.col("stripe")))
    scored = (stripes.select("word", "total", F.explode("stripe").alias("neighbor", "n"))
              .select("word", "neighbor", "n", "total",
                      (F.col("n").cast("double") / F.col("total")).alias("rf")))
    return _rank_top(scored, k)


def top_cooccurrence_pairs_sampled(lines: DataFrame, fraction: float = 0.1, seed: int = 7,
                                   k: int = TOP_K, min_total: int = 30) -> DataFrame:
    """Approximate top-k pairs by rf from a Bernoulli sample of lines.

    Sampling is the point of this operator: the pair expansion shrinks with
    the sample.  ``n`` and ``total`` are the counts within the sample; ``rf``
    estimates the corpus share.  Pairs rank by the lower end of the 95% Wilson interval
    of their share, among words with at least ``min_total`` neighbors in the sample: shares
    of rarer words cannot be told from a sample, so only the exact job ranks those.
    """
    sample = lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = cooccurrence_counts(sample)
    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    scored = counts.join(totals, "word").select(
        "word", "neighbor", "n", "total", (F.col("n").cast("double") / F.col("total")).alias("rf"))
    p, n, z = F.col("rf"), F.col("total"), 1.96
    lower = (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    top = scored.where(n >= min_total).orderBy(F.desc(lower), "word", "neighbor").limit(k)
    return _rank_top(top, k).withColumnRenamed("n", "n_sampled").withColumnRenamed("total", "total_sampled")
