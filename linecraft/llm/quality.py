"""Text quality: histogram gradient-boosted trees over statistics of each document.

Training bins every statistic at quantiles and grows shallow trees from gradient histograms.  The trees
are flattened into arrays, and scoring walks all of them for a whole batch at once in numpy.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SYMBOL = re.compile(r"[^\w\s.,;:'\"()?-]")
N_FEATURES = 16


def statistics(text: str) -> list[float]:
    """Sizes, shares of kinds of characters, and how much words and lines repeat.  Empty texts give zeros."""
    tokens = text.split()
    if not tokens:
        return [0.0] * N_FEATURES
    n, size = len(tokens), len(text)
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(tokens)
    symbols = Counter(SYMBOL.findall(text))
    letters = sum(map(len, WORD.findall(text)))
    stops = text.count(".") + text.count("?")
    pairs = len(set(zip(tokens, tokens[1:])))
    same = sum(a == b for a, b in zip(tokens, tokens[1:]))
    return [
        np.log1p(n), np.log1p(size), size / n, letters / size,
        sum(symbols.values()) / n, max(symbols.values(), default=0) / n, len(symbols),
        sum(map(str.isupper, tokens)) / n, sum(map(str.istitle, tokens)) / n, sum(map(str.isalpha, tokens)) / n,
        len(counts) / n, max(counts.values()) / n, pairs / n, same / n,
        stops / n, len(set(lines)) / len(lines),
    ]


def matrix(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(text or "") for text in texts], dtype=np.float32).reshape(-1, N_FEATURES)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees side by side: node ``i`` of a tree has its children at ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row."""
        trees = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(rows), len(self.feature)), dtype=np.int32)
        at = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            right = rows[at, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        margin = self.start + self.value[trees, node - (2 ** self.depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
               bins: int = 64, smooth: float = 2.0) -> Forest:
    """Boost ``trees`` trees of ``depth`` levels on the logistic loss."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), np.int32), np.full((trees, inner), np.inf, np.float32)
    value = np.zeros((trees, 2 ** depth))
    if len(np.unique(labels)) < 2:
        return Forest(feature, threshold, value, depth, start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1], method="lower")).astype(np.float32) for column in rows.T]
    binned = np.column_stack([np.searchsorted(edge, column, side="left") for edge, column in zip(edges, rows.T)])
    cells = binned + np.arange(rows.shape[1]) * bins
    margin = np.full(len(rows), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = p - labels, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, wide = 2 ** level - 1, 2 ** level
            key = ((node - first)[:, None] * rows.shape[1] * bins + cells).ravel()
            sums = [np.bincount(key, np.repeat(part, rows.shape[1]), wide * rows.shape[1] * bins).reshape(wide, -1, bins).cumsum(axis=2)
                    for part in (slope, curve)]
            (g, h), (g_all, h_all) = sums, [part[:, :, -1:] for part in sums]
            gain = g ** 2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth) - g_all ** 2 / (h_all + smooth)
            gain[(h < 1) | (h_all - h < 1)] = 0
            best = gain.reshape(wide, -1).argmax(axis=1)
            for i in np.flatnonzero(gain.reshape(wide, -1).max(axis=1) > 1e-6):
                column, cut = divmod(int(best[i]), bins)
                if cut < len(edges[column]):
                    feature[tree, first + i], threshold[tree, first + i] = column, edges[column][cut]
            right = rows[np.arange(len(rows)), feature[tree, node]] > threshold[tree, node]
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = (np.bincount(leaf, part, 2 ** depth) for part in (slope, curve))
        value[tree] = -rate * g / (h + smooth)
        margin += value[tree][leaf]
    return Forest(feature, threshold, value, depth, start)


def train_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> Forest:
    """Fit on ``labels`` (doc_id, quality 0 or 1).

    At most ``max_labels`` labelled documents take part, chosen by a hash of doc_id; the driver
    holds only their statistics.  Null labels are left out.  With one class only, every text
    gets that class's share.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "features": list(matrix(batch["text"]))})

    known = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
             .mapInPandas(describe, "quality int, features array<float>").toPandas())
    rows = np.array(known["features"].tolist(), dtype=np.float32).reshape(-1, N_FEATURES)
    return fit_forest(rows, known["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better text) and ``predicted``, from the whole text alone.  Null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = matrix(texts)
            yield pd.Series(np.concatenate([forest.score(rows[i:i + 1000]) for i in range(0, len(rows), 1000)] or [np.zeros(0)]))

    return docs.select("doc_id", score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
