"""Word vectors from the lines that words share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.operators.cooccurrence import cooccurrence_counts, cooccurrence_marginals
from linecraft.session import stored

#: Directions carried beside those asked for; they make the others settle in few steps.
SPARE = 14


def associations(lines: DataFrame, min_total: int) -> tuple[DataFrame, DataFrame]:
    """The words with at least ``min_total`` neighbors, and ``(word, neighbor, strength)`` for pairs that share lines more often than by chance.

    ``strength`` is the logarithm of how many times more often.
    """
    totals = stored(cooccurrence_marginals(lines), "totals")
    everything = totals.agg(F.sum("total")).first()[0] or 0
    words = stored(totals.where(F.col("total") >= min_total), "words")
    near = words.select(F.col("word").alias("neighbor"), F.col("total").alias("neighbor_total"))
    strength = F.log(F.col("n") * F.lit(float(everything)) / (F.col("total").cast("double") * F.col("neighbor_total")))
    pairs = cooccurrence_counts(lines).join(words, "word").join(near, "neighbor").select("word", "neighbor", strength.alias("strength")).where("strength > 0")
    return words.select("word"), stored(pairs, "associations")


def _in_place(pairs: DataFrame) -> DataFrame:
    """``pairs`` laid out by neighbor on the executors' disks, so that vectors come to them and they are shuffled once only.

    One part for each task slot: each part sends a sum for nearly every word, so more parts would send more.
    """
    return pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism, "neighbor").persist(StorageLevel.DISK_ONLY)


def _times(pairs: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """The association matrix times ``vectors`` (word, v): each word's sum of its neighbors' vectors by strength."""
    sums = [F.sum(F.col("strength") * F.get("v", F.lit(i))).alias(f"s{i}") for i in range(width)]
    met = pairs.join(vectors.select(F.col("word").alias("neighbor"), "v").hint("shuffle_hash"), "neighbor")
    return met.groupBy("word").agg(*sums).select("word", F.array(*[f"s{i}" for i in range(width)]).alias("v"))


def _inner_products(vectors: DataFrame, width: int) -> np.ndarray:
    """The inner products of all columns; each task adds up its own rows, Spark adds up the tasks."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["v"].to_numpy())
                total += rows.T @ rows
        yield pd.DataFrame({"at": np.arange(width * width), "value": total.ravel()})

    found = vectors.select("v").mapInPandas(products, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(width * width)
    total[found["at"]] = found["value"]
    return total.reshape(width, width)


def _turned(column: str, matrix: np.ndarray) -> Column:
    """The vectors in ``column`` times a small matrix."""
    @F.pandas_udf("array<double>")
    def turn(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(vectors.to_numpy()) @ matrix) if len(vectors) else [], dtype=object)

    return turn(column)


def word_vectors(lines: DataFrame, size: int = 50, min_total: int = 150, precision: float = 1e-3) -> DataFrame:
    """``(word, vector, context)``: the inner product of one word's ``vector`` and another's ``context`` tells how strongly they attract each other.

    Words with at least ``min_total`` neighbors in their lines take part.  Together the vectors rebuild the matrix of ``associations`` nearly as well as
    any of ``size`` numbers can: random directions are multiplied by the matrix again and again, which turns them to its strongest
    ones, until a step explains less than ``precision`` more of the matrix.

    The matrix stays a table of its nonzero cells; only products of ``size`` by ``size`` numbers reach Spark's driver.
    """
    words, pairs = associations(lines, min_total)
    width = size + SPARE
    start = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: F.xxhash64("word", i) / F.lit(2.0 ** 63))
    pairs = _in_place(pairs)
    weight = pairs.agg(F.sum(F.col("strength") ** 2)).first()[0]
    if not weight:
        pairs.unpersist()
        nothing = F.array_repeat(F.lit(0.0), size)
        return words.select("word", nothing.alias("vector"), nothing.alias("context"))
    product, explained = stored(_times(pairs, words.select("word", start.alias("v")), width), "vectors"), 0.0
    while True:
        values, turns = np.linalg.eigh(_inner_products(product, width))
        # Directions that the matrix lacks stay zero.
        scale = np.where(values > values[-1] * 1e-12, 1 / np.sqrt(np.maximum(values, 1e-300)), 0.0)
        basis = stored(product.select("word", _turned("v", turns * scale).alias("v")), "vectors")
        product = stored(_times(pairs, basis, width), "vectors")
        values, turns = np.linalg.eigh(_inner_products(product, width))
        before, explained = explained, values[-size:].sum()
        if explained - before <= precision * weight:
            break
    pairs.unpersist()
    strongest, root = turns[:, ::-1][:, :size], np.maximum(values[::-1][:size], 0) ** 0.25
    inverse = np.where(root > root[0] * 1e-6, 1 / np.maximum(root, 1e-300), 0.0)
    found = basis.select("word", _turned("v", strongest * root).alias("vector")).join(product.select("word", _turned("v", strongest * inverse).alias("context")), "word")
    nothing = F.array_repeat(F.lit(0.0), size)
    return words.join(found, "word", "left").select("word", F.coalesce("vector", nothing).alias("vector"), F.coalesce("context", nothing).alias("context"))
