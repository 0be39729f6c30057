"""Near-duplicate texts by SimHash: equal blocks find close fingerprints, counting bits confirms them.

A fingerprint has 64 bits.  Cut into eight blocks, two fingerprints that differ in at most two bits agree
in at least six blocks, so they meet under one of the 28 choices of six.  A meeting place
fixes 48 bits, hence holds at most 65,536 distinct fingerprints whatever the corpus.  Copies share
a fingerprint and enter once.  Links join fingerprints into components by repeated contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.common import per_text, stored, whole_rows

BITS = 64


def fingerprint(text: str, shingle: int = 3) -> int:
    """Bit i is set if more than half of the shingles' hashes have it; no words give zero.

    Words are split at ASCII white space, A-Z counts as a-z; fewer words than ``shingle`` make one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(part, 42) for part in parts), np.uint64, len(parts))
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        some = hashes[start:start + (1 << 16)]
        set_bits += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(parts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` as a signed long."""
    of_text = per_text("fingerprint long", lambda: lambda text: (int(np.uint64(fingerprint(text, shingle)).astype(np.int64)),))
    return docs.select("doc_id", of_text("text")["fingerprint"].alias("fingerprint"))


def block_masks(distance: int) -> list[int]:
    """Bit masks that keep all but ``distance`` of the blocks; each as a signed long."""
    blocks = distance + 6
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(part for i, part in enumerate(parts) if i not in left_out) for left_out in combinations(range(blocks), distance)]
    return [mask - (1 << BITS) if mask >> 63 else mask for mask in masks]


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect every two of ``values`` within ``distance`` bits, directly or through others; one fewer than values at most."""
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i in range(len(values) - 1):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= distance) + i + 1:
            a, b = root(i), root(int(j))
            if a != b:
                parent[b] = a
                links.append((int(values[i]), int(values[j])))
    return links


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """``a`` and ``b``: links between distinct fingerprints that keep every two within ``distance`` bits connected."""
    masks = F.array(*[F.lit(mask) for mask in block_masks(distance)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
    met = (keyed.groupBy("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block"))
           .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for members in batch["members"] for link in spanning_links(np.sort(np.asarray(members, np.int64)), distance)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return met.mapInPandas(verify, "a long, b long").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that ``links`` (a, b) reach from it; nodes without links are absent.

    Every turn links each node's larger neighbours to its smallest one, then its smaller
    neighbours likewise, until all that is left are stars around the smallest nodes.  A node
    with many links stays many rows, never one group in memory.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").select(F.explode(F.array(
            F.struct(F.col("node"), F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"))
            .select("e.*").where("node != root").distinct())
        edges = stored(small)
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")), F.count_distinct("node")).first())
        if now == before:
            return edges
        before = now


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest doc_id reachable over close fingerprints.

    Null texts count as empty; all texts without words share fingerprint zero.  Rows that repeat a doc_id
    stay.  A null doc_id is never the smallest unless its component has no other.
    """
    prints = stored(fingerprints(docs, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = smallest_reachable(close_links(distinct.select("fingerprint"), distance))
    named = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with only the smallest doc_id of each component; its columns stay as they are.

    Rows that repeat a doc_id are one document and stay or go together.  Rows without a doc_id stay.
    """
    gone = near_duplicates(docs, shingle, distance).where("doc_id != component_id").select(F.col("doc_id").alias("gone_id")).distinct()
    return whole_rows(docs).join(gone, F.col("doc_id") == F.col("gone_id"), "left_anti").select("row.*")
