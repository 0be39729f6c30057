"""Exact highest inner products by KD-trees, one per shard of the vectors.

Vectors become whole numbers, so scores are exact.  Each shard splits its vectors at medians
into tight boxes; a query visits boxes in the order of the best score that their bounds
allow and stops when no box can beat its k-th best score.  Shards are searched in three rounds,
few at first; a query carries its k-th score so far into the next round.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.llm.common import stored

LEAF = 128
#: Below any score: the bar of a query that has not met k vectors yet.
NO_BAR = -(2 ** 63)


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale`` rounded down.

    Vectors that are null or hold a null or non-finite component are left out, as are rows without a vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where("vec_id is not null").where(finite).select("vec_id", scaled.alias("vector"))


class KDTree:
    """Boxes over rows of whole numbers; ``order`` lists the rows so that each box holds a slice."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.arange(len(rows))
        self.nodes: list[tuple[np.ndarray, np.ndarray, int, int, int]] = []
        waiting = [(0, len(rows), -1)]
        while waiting:
            start, end, above = waiting.pop()
            own = rows[order[start:end]]
            low, high = own.min(axis=0), own.max(axis=0)
            at = len(self.nodes)
            self.nodes.append((low, high, start, end, above))
            if end - start > LEAF and (high > low).any():
                middle = (end - start) // 2
                split = np.argpartition(own[:, (high - low).argmax()], middle)
                order[start:end] = order[start:end][split]
                waiting += [(start, start + middle, at), (start + middle, end, at)]
        self.ids, self.rows = ids[order], rows[order]
        self.children: dict[int, list[int]] = {}
        for at, node in enumerate(self.nodes):
            self.children.setdefault(node[4], []).append(at)

    def bound(self, node: int, query: np.ndarray) -> int:
        """The highest score that any vector inside the node's box could reach."""
        low, high = self.nodes[node][:2]
        return int(np.maximum(query * low, query * high).sum())

    def search(self, own: int, query: np.ndarray, k: int, bar: int = NO_BAR) -> list[tuple[int, int]]:
        """The best ``k`` (score, -vec_id) other than ``own``; scores under ``bar`` may be missing."""
        best: list[tuple[int, int]] = []
        queue = [(-self.bound(0, query), 0)]
        while queue:
            limit, node = heapq.heappop(queue)
            if -limit < bar or len(best) == k and -limit < best[0][0]:
                break
            if node in self.children:
                for child in self.children[node]:
                    heapq.heappush(queue, (-self.bound(child, query), child))
                continue
            start, end = self.nodes[node][2:4]
            scores, ids = self.rows[start:end] @ query, self.ids[start:end]
            least = best[0][0] if len(best) == k else bar
            for i in np.flatnonzero(scores >= least):
                if ids[i] != own:
                    (heapq.heappushpop if len(best) == k else heapq.heappush)(best, (int(scores[i]), -int(ids[i])))
        return sorted(best, reverse=True)


def ranked(by: list[str], order: list[Column], k: int) -> Column:
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order)) <= k


def search_shards(k: int):
    """A function over the rows of whole shards: the vectors of one length come first, then the queries that meet them.

    A shard's tree is built once; queries pass by in batches, so only the shard's own vectors are held.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, held, tree = None, [], None
        for batch in batches:
            found = []
            for (own_length, asks), rows in batch.groupby(["length", "asks"]):
                if own_length != length:
                    length, held, tree = own_length, [], None
                if not asks:
                    held.append((rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())))
                    continue
                if held:
                    tree, held = KDTree(*map(np.concatenate, zip(*held))), []
                if tree:
                    for query_id, vector, bar in zip(rows["vec_id"], rows["vector"], rows["bar"]):
                        found += [(query_id, -vec_id, score) for score, vec_id in tree.search(query_id, vector, k, bar)]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 20_000) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` highest inner products, ties to the smaller vec_id.

    Both inputs have (vec_id, vector) from ``whole_numbers``; a query never meets its own vec_id, and vectors of
    another length never meet.  Every vector goes to one shard of about ``shard_rows``, which bounds a task's
    memory at any size; only queries are copied, once to each shard.  Of equal vectors only the ``k + 1``
    smallest ids can rank, so no more of them travel.
    """
    kept = stored(vectors.distinct().withColumn("kept", ranked(["vector"], [F.col("vec_id")], k + 1)).where("kept").drop("kept"))
    asked = stored(queries.distinct())
    shards = max(1, math.ceil(kept.count() / shard_rows))
    placed = kept.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    order = [F.desc("score"), F.col("vec_id")]
    best, start = None, 0
    for end in sorted({math.ceil(shards / 16), math.ceil(shards / 4), shards}):
        bars = asked.withColumn("bar", F.lit(NO_BAR))
        if best is not None:
            reached = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
            bars = asked.join(reached, "vec_id", "left").select("vec_id", "vector", F.coalesce("reached", F.lit(NO_BAR)).alias("bar"))
        asking = bars.select("vec_id", "vector", "bar", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(start), F.lit(end - 1))).alias("shard"))
        there = placed.where(F.col("shard").between(start, end - 1)).select("vec_id", "vector", F.lit(NO_BAR).alias("bar"), F.lit(False).alias("asks"), "shard")
        found = (there.unionByName(asking).withColumn("length", F.size("vector")).repartitionById(end - start, F.col("shard") - start)
                 .sortWithinPartitions("length", "asks").mapInPandas(search_shards(k), "query_id long, vec_id long, score long"))
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = stored(found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k))
        start = end
    return best.select("query_id", "rank", "vec_id", "score")
