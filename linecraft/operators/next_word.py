"""How likely a word is after the two before it, learned from a corpus by interpolated Kneser-Ney smoothing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.functions import tokens
from linecraft.session import stored


@dataclass
class NextWordModel:
    """Counted triples and what they say about shorter contexts."""

    triples: DataFrame   # first, second, next, n
    contexts: DataFrame  # first, second, total, followers
    pairs: DataFrame     # second, next, q: the chance after one word
    seconds: DataFrame   # second, rest: what one word leaves for any next word
    nexts: DataFrame     # next, r: the chance whatever comes before
    discount: float


def smoothed(n: Column, total: Column, kinds: Column, lower: Column, discount: float) -> Column:
    """The discounted share of ``n``, and what the discounts of all ``kinds`` leave, spread like ``lower``."""
    return (n - discount) / total + discount * kinds / total * lower


def learn_next_words(lines: DataFrame, discount: float = 0.75) -> NextWordModel:
    """The model of all triples of neighbouring tokens on a line."""
    words = lines.select(tokens("line").alias("t"))
    size = F.greatest(F.size("t") - 2, F.lit(0))
    triples = words.select(F.inline(F.arrays_zip(F.slice("t", 1, size).alias("first"), F.slice("t", 2, size).alias("second"), F.slice("t", 3, size).alias("next"))))
    triples = stored(triples.toDF("first", "second", "next").groupBy("first", "second", "next").agg(F.count("*").alias("n")), "triples")
    contexts = triples.groupBy("first", "second").agg(F.sum("n").alias("total"), F.count("*").alias("followers"))
    seen = stored(triples.groupBy("second", "next").agg(F.count("*").alias("x")), "pairs")
    nexts = seen.groupBy("next").agg((F.count("*") / seen.count()).alias("r")) if not seen.isEmpty() else seen.select("next", F.lit(0.0).alias("r"))
    seconds = seen.groupBy("second").agg(F.sum("x").alias("total"), F.count("*").alias("followers"))
    pairs = seen.join(seconds, "second").join(nexts, "next").select("second", "next", smoothed(F.col("x"), F.col("total"), F.col("followers"), F.col("r"), discount).alias("q"))
    return NextWordModel(triples, contexts, pairs, seconds.select("second", (discount * F.col("followers") / F.col("total")).alias("rest")), nexts, discount)


def seen_triples(model: NextWordModel) -> DataFrame:
    """``(first, second, next, n, p)`` for every triple of the corpus."""
    p = smoothed(F.col("n"), F.col("total"), F.col("followers"), F.col("q"), model.discount)
    return model.triples.join(model.contexts, ["first", "second"]).join(model.pairs, ["second", "next"]).select("first", "second", "next", "n", p.alias("p"))


def next_word_chances(model: NextWordModel, asked: DataFrame) -> DataFrame:
    """``asked`` (``first``, ``second``, ``next``) with ``p``, for triples of the corpus and any others.

    Over all words that ever come third, the chances after two words add up to 1.  After two words never
    seen together the second alone decides, after an unseen one the word's general share.  A word that never comes third has chance 0.
    """
    r = F.coalesce("r", F.lit(0.0))
    q = F.coalesce("q", F.col("rest") * r, r)
    share = F.greatest(F.coalesce("n", F.lit(0)) - F.lit(model.discount), F.lit(0.0)) / F.col("total")
    p = F.coalesce(share + model.discount * F.col("followers") / F.col("total") * q, q)
    return (asked.join(model.triples, ["first", "second", "next"], "left").join(model.contexts, ["first", "second"], "left")
            .join(model.pairs, ["second", "next"], "left").join(model.seconds, "second", "left").join(model.nexts, "next", "left")
            .select(*[asked[name] if name not in ("first", "second", "next") else F.col(name) for name in asked.columns], p.alias("p")))
