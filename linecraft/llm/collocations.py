"""Phrases of neighbouring words that belong together, per language.

The phrases are the nodes of a suffix tree over words, cut off at a few words' depth.  The tree is never
in one place.  Every word position is a leaf: the words from there on, up to the depth or to
the first pair of words too rare for any phrase.  Equal leaves are added up, then sorted and dealt out by ranges, so each task
holds the prefixes that fit its share; a prefix too frequent for one share is cut at longer prefixes.
Each share builds its own subtree, in parts of one batch, and reads a phrase's count from its
leaves.  Only the outermost branches of a part may go on in the next one; they are added up at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linecraft.session import stored

#: Characters that end a phrase.
BREAKS = r"[.,;:!?\n-\r]+"
#: Bits that flag frequent pairs of words: 16 MB, however many there are.  When most are set, leaves grow longer, not wrong.
FLAGS = 1 << 27
#: Leaves in one task's share of the tree.
SHARE = 1_000_000
#: Parts in which a language's phrases are ranked first.
PARTS = 64
#: Bytes of text that a task splits at once.
TEXT_BYTES = 4_000_000


def words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    """The words of some texts of one language in a row; a line feed stands for every end of a phrase."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // TEXT_BYTES
        for start, end in zip(starts := np.unique(part, return_index=True)[1], [*starts[1:], len(batch)]):
            some = batch.slice(start, end - start)
            for lang in pc.unique(some["lang"]).to_pylist():
                texts = pc.ascii_lower(some["text"].filter(pc.equal(some["lang"], lang)))
                marked = pc.binary_join_element_wise(pc.replace_substring_regex(texts, BREAKS, " \n "), "\n", " ")
                found = pc.split_pattern_regex(marked, "[ \t]+").flatten()
                yield lang, found.filter(pc.not_equal(found, "")).dictionary_encode()


def pair_hashes(lang: str, words: pa.DictionaryArray) -> np.ndarray:
    """A number for every word with the one after it; of equal pairs, the same in every task."""
    of_word = pd.util.hash_array(np.array(words.dictionary.to_pylist(), object), categorize=False)[words.indices.to_numpy()]
    return ((of_word[:-1] ^ np.uint64(zlib.crc32(lang.encode()))) * np.uint64(0x9E3779B97F4A7C15) ^ of_word[1:]).view(np.int64)


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """``FLAGS`` flags; that of every pair of words which occurs ``least`` times is set, and by chance a few others.

    All phrases are made of such pairs.  The flags' size is fixed, so they can go to every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in words_by_language(batches):
            found, n = np.unique(pair_hashes(lang, words)[~next_to_break(words)], return_counts=True)
            for some in range(0, len(found), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(found[some:some + 100_000]), pa.array(n[some:some + 100_000])], ["pair", "n"])

    counted = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    flag = counted.select((F.col("pair").bitwiseAND(FLAGS - 1)).alias("flag"))
    set_bits = flag.groupBy(F.shiftright("flag", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(flag & 63 as int)))").alias("bits")).toPandas()
    flags = np.zeros(FLAGS // 64, np.int64)
    flags[set_bits["at"]] = set_bits["bits"]
    return flags


def next_to_break(words: pa.DictionaryArray) -> np.ndarray:
    """Whether the word or the one after it is the end of a phrase, for all words but the last."""
    is_break = pc.equal(words.dictionary, "\n").to_numpy(zero_copy_only=False)[words.indices.to_numpy()]
    return is_break[:-1] | is_break[1:]


def leaves(texts: DataFrame, least: int, depth: int) -> DataFrame:
    """``lang``, ``leaf`` and ``n``: the words from every position on, up to ``depth`` or to the first pair too rare for a phrase.

    A space follows every word, so leaves under one node stand side by side when sorted.
    """
    flags = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = lambda lang, leaf, n: pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pc.binary_join_element_wise(leaf, "", " "), pa.array(n, pa.int64())], ["lang", "leaf", "n"])
        for lang, words in words_by_language(batches):
            place, bit = words.indices.to_numpy(), pair_hashes(lang, words) & (FLAGS - 1)
            joined = (flags.value[bit >> 6] >> (bit & 63) & 1).astype(bool) & ~next_to_break(words)
            stops = np.append(np.where(joined, len(place), np.arange(len(joined))), len(joined))
            length = np.minimum(np.minimum.accumulate(stops[::-1])[::-1] - np.arange(len(place)) + 1, depth)
            alone = np.bincount(place[length == 1], minlength=len(words.dictionary))
            alone[pc.index(words.dictionary, "\n").as_py()] = 0
            yield batch(lang, words.dictionary.take(pa.array(np.flatnonzero(alone))), alone[alone > 0])
            starts = np.flatnonzero(length > 1)
            for some in range(0, len(starts), 100_000):
                n = length[starts[some:some + 100_000]]
                ends = np.cumsum(n)
                at = np.repeat(starts[some:some + 100_000] - ends + n, n) + np.arange(ends[-1])
                spaced = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), words.dictionary.take(pa.array(place[at])))
                yield batch(lang, pc.binary_join(spaced, " "), np.ones(len(n), np.int64))

    return texts.mapInArrow(cut, "lang string, leaf string, n long").groupBy("lang", "leaf").agg(F.sum("n").alias("n"))


def subtree(batch: pa.RecordBatch, least: int, depth: int) -> pa.RecordBatch:
    """The nodes over some sorted leaves that occur ``least`` times, and all nodes that neighbouring leaves may share."""
    words = pc.split_pattern(batch["leaf"], " ")
    start, size = words.offsets.to_numpy()[:-1], words.value_lengths().to_numpy() - 1
    code = words.values.dictionary_encode().indices.to_numpy()
    lang, n = batch["lang"].dictionary_encode().indices.to_numpy(), batch["n"].to_numpy()
    new = np.concatenate([[True], lang[1:] != lang[:-1]])
    rows, phrases, totals = [], [], []
    for level in range(depth):
        at = np.where(level < size, code[np.minimum(start + level, len(code) - 1)], -1)
        new |= np.concatenate([[True], at[1:] != at[:-1]])
        first = np.flatnonzero(new)
        total = np.add.reduceat(n, first)
        known = total >= least
        known[[0, -1]] = True
        known &= at[first] >= 0
        rows += first[known].tolist()
        totals += total[known].tolist()
        phrases += [" ".join(leaf.split(" ", level + 1)[:level + 1]) for leaf in batch["leaf"].take(pa.array(first[known])).to_pylist()]
    return pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(rows, pa.int64())), pa.array(phrases, pa.string()), pa.array(totals, pa.int64())], ["lang", "phrase", "n"])


def frequent_phrases(found: DataFrame, least: int, depth: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all words and phrases up to ``depth`` words that occur ``least`` times, from stored leaves."""
    spark = found.sparkSession
    shares = max(found.count() // SHARE + 1, spark.sparkContext.defaultParallelism)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield subtree(batch, least, depth)

    nodes = (found.repartitionByRange(shares, "lang", "leaf").sortWithinPartitions("lang", "leaf")
             .mapInArrow(count, "lang string, phrase string, n long"))
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language whose words occur together most beyond chance.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and these into words at spaces and tabs.  A
    phrase has 2 to ``longest`` words in a row within a piece and occurs ``a >= least`` times.  Cut in two parts that occur ``l`` and ``r`` times, among
    ``n`` words of the language, it scores ``1000 * a * n / (l * r)``, rounded down; its weakest cut counts (of equals, the earliest).
    A phrase that only ever occurs inside a longer one is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  Documents without a language
    count as ``und``.  Null and empty texts hold no words.  Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = stored(leaves(texts, least, longest), "leaves")
    counts = stored(frequent_phrases(found, least, longest), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    inner = phrases.where(F.size("words") > 2)
    covered = inner.select("lang", F.explode(F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1))).alias("phrase"), F.col("a").alias("longer"))
    whole = (phrases.select("lang", "phrase", "a", F.lit(0).cast("long").alias("longer"))
             .unionByName(covered.select("lang", "phrase", F.lit(0).cast("long").alias("a"), "longer"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.max("longer").alias("longer")).where("longer < a"))

    cuts = (whole.withColumn("words", words).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest")))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(found.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
              .withColumn("score", F.expr("(cast(1000 as decimal(38,0)) * a * n) div (cast(l as decimal(38,0)) * r)")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = (F.desc("cut.score"), F.desc("a"), "phrase")
    place = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    # The best of every part of a language first, so that ranking a language takes few rows.
    best = weakest.withColumn("part", F.pmod(F.hash("phrase"), F.lit(PARTS))).withColumn("rank", place("lang", "part")).where(F.col("rank") <= top)
    return best.withColumn("rank", place("lang")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
