"""Lines that many documents share, dropped everywhere but in one of them, with a reversible index.

The index keeps exact references (which document holds which long line) and, per shard of
the lines' keys, a cuckoo filter of the lines shared widely enough to drop.  Filters take insertions and
deletions, so documents can join and leave the index at the cost of the lines they hold.  Cleaning sends
each line's key to its shard's filter first; only lines that it flags go to the exact counts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.llm.common import stored, whole_rows

SPACE = " \t\n\x0b\x0c\r"
SLOTS, KICKS = 4, 500
#: Keys that one filter should hold; their number decides how many shards there are.
SHARD_KEYS = 1_000_000
#: Tasks that may share the lines of one shard, as a single line may be in a third of all documents.
COPIES = 8


def line_key(line: str, min_chars: int) -> bytes | None:
    """A 16-byte hash of the line without outer white space, A-Z as a-z; None if it has fewer than ``min_chars`` code points."""
    line = line.strip(SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


class CuckooFilter:
    """16-bit marks in buckets of four, each key in one of two buckets.

    A key must be inserted once and deleted only after that.  A filter that found no place for a key
    becomes open: it lets every key pass, which costs lookups but no answer, until it is built anew.
    """

    def __init__(self, slots: bytes = b"", keys: int = 0):
        buckets = 1 << max(1, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * 0.8)))))
        self.slots = array("H", slots or bytes(2 * SLOTS * buckets))
        self.mask = len(self.slots) // SLOTS - 1
        self.open = self.mask == 0

    def places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[4:6], "little") or 1
        first = int.from_bytes(key[6:12], "little") & self.mask
        return mark, first, self.other(first, mark)

    def other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 7 | 1) & self.mask

    def put(self, bucket: int, old: int, new: int) -> bool:
        for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.slots[at] == old:
                self.slots[at] = new
                return True
        return False

    def insert(self, key: bytes) -> None:
        mark, bucket, second = self.places(key)
        if self.open or self.put(bucket, 0, mark) or self.put(second, 0, mark):
            return
        for kick in range(KICKS):
            at = bucket * SLOTS + kick % SLOTS
            self.slots[at], mark = mark, self.slots[at]
            bucket = self.other(bucket, mark)
            if self.put(bucket, 0, mark):
                return
        self.slots, self.mask, self.open = array("H", bytes(2 * SLOTS)), 0, True

    def delete(self, key: bytes) -> None:
        mark, first, second = self.places(key)
        if not self.open and not self.put(first, mark, 0):
            self.put(second, mark, 0)

    def __contains__(self, key: bytes) -> bool:
        mark, first, second = self.places(key)
        slots = self.slots
        return self.open or mark in slots[first * SLOTS:first * SLOTS + SLOTS] or mark in slots[second * SLOTS:second * SLOTS + SLOTS]


@dataclass(frozen=True)
class LineIndex:
    """``references`` (key, doc_id), ``shared`` (key, n_docs, last_id) and ``filters`` (shard, slots) of the shared keys."""

    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    min_chars: int
    min_docs: int
    shards: int


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``key`` and ``doc_id``, once per row and long line.  Rows without a doc_id hold none."""

    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = {line_key(line, min_chars) for line in text.split("\n")} - {None}
                keys += found
                ids += [doc_id] * len(found)
            yield pd.DataFrame({"key": keys, "doc_id": ids})

    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    return known.mapInPandas(of_batch, "key binary, doc_id long")


def references(docs: DataFrame, min_chars: int) -> DataFrame:
    """``key`` and ``doc_id``, once per document and long line."""
    return long_lines(docs, min_chars).distinct()


def shared_keys(refs: DataFrame, min_docs: int) -> DataFrame:
    """Exact reference counts of the keys that at least ``min_docs`` documents hold, with the largest doc_id."""
    return refs.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id")).where(F.col("n_docs") >= min_docs)


def in_shard(shards: int) -> Column:
    """The shard of ``key``, from its first two bytes."""
    return (F.conv(F.hex(F.substring("key", 1, 2)), 16, 10).cast("int") % shards).alias("shard")


def shards_for(shared: DataFrame) -> int:
    return min(1 << 16, max(64, shared.count() // SHARD_KEYS + 1))


def new_filters(keys: DataFrame) -> DataFrame:
    """``shard`` and ``slots``: a filter with room to grow for the keys of every shard."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter(keys=2 * len(keys))
        for key in keys["key"]:
            made.insert(key)
        return pd.DataFrame({"shard": keys["shard"][:1], "slots": [made.slots.tobytes()]})

    return keys.groupBy("shard").applyInPandas(build, "shard int, slots binary")


def index_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> LineIndex:
    """Index every long line of ``docs``; the number of shards follows that of the shared lines."""
    refs = stored(references(docs, min_chars))
    shared = stored(shared_keys(refs, min_docs))
    shards = shards_for(shared)
    return LineIndex(refs, shared, stored(new_filters(shared.select(in_shard(shards), "key"))), min_chars, min_docs, shards)


def change_index(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None) -> LineIndex:
    """The index after documents joined and left; ``removed`` needs their doc_id alone.

    Only filters of keys whose standing changed are touched: a key enters its filter when
    enough documents hold it and leaves when too few still do.  A filter that ran full is built anew, larger, and
    all of them are if the shared lines need twice as many shards.
    """
    refs = index.references
    if removed is not None:
        refs = refs.join(removed.select("doc_id").distinct(), "doc_id", "left_anti").select("key", "doc_id")
    if added is not None:
        refs = refs.union(references(added, index.min_chars)).distinct()
    refs = stored(refs)
    shared = stored(shared_keys(refs, index.min_docs))
    shards = shards_for(shared)
    if shards > 2 * index.shards:
        return LineIndex(refs, shared, stored(new_filters(shared.select(in_shard(shards), "key"))), index.min_chars, index.min_docs, shards)
    changed = (shared.select("key", F.lit(1).alias("step")).union(index.shared.select("key", F.lit(-1)))
               .groupBy("key").agg(F.sum("step").alias("step")).where("step != 0").select(in_shard(index.shards), "key", "step"))

    def apply(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter(old["slots"].iloc[0]) if len(old) else CuckooFilter(keys=2 * len(keys))
        for key, step in zip(keys["key"], keys["step"]):
            made.insert(key) if step > 0 else made.delete(key)
        shard = (old if len(old) else keys)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "slots": [made.slots.tobytes()]})

    filters = stored(index.filters.groupBy("shard").cogroup(changed.groupBy("shard")).applyInPandas(apply, "shard int, slots binary"))
    is_open = F.octet_length("slots") <= 2 * SLOTS
    crowded = shared.select(in_shard(index.shards), "key").join(filters.where(is_open).select("shard"), "shard", "left_semi")
    return LineIndex(refs, shared, stored(filters.where(~is_open).union(new_filters(crowded))), index.min_chars, index.min_docs, index.shards)


def screen(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``key`` and ``doc_id`` of long lines that may be shared.

    Keys go to the tasks that hold their shard's filter, which reads them one batch after the other.
    """
    copy = F.pmod(F.hash("doc_id"), F.lit(COPIES))
    keys = long_lines(docs, index.min_chars).select(in_shard(index.shards), copy.alias("copy"), F.lit(None).cast("binary").alias("slots"), "key", "doc_id")
    filters = index.filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"), "slots", F.lit(None).cast("binary").alias("key"),
                                   F.lit(0).cast("long").alias("doc_id"))

    def pass_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, shared = None, CuckooFilter(keys=1)
        for batch in batches:
            found = []
            for of_shard, slots, key in zip(batch["shard"], batch["slots"], batch["key"]):
                if key is None:
                    shard, shared = of_shard, CuckooFilter(slots)
                found.append(key is not None and of_shard == shard and key in shared)
            yield batch.loc[found, ["key", "doc_id"]]

    # Each filter comes before the keys of its shard.
    together = filters.union(keys).repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("slots").isNull())
    return together.mapInPandas(pass_on, "key binary, doc_id long")


def drop_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Each input row in ``row``, with ``doc_id``, the cleaned ``text``, ``n_lines`` before and ``n_dropped``.

    A line goes if the index counts it as shared and its largest doc_id is another one.  All other lines stay,
    joined by line breaks.  A null text counts as one empty line; rows without a doc_id keep all lines.
    """
    dropped = (screen(docs, index).join(index.shared, "key").where("doc_id != last_id")
               .groupBy(F.col("doc_id").alias("dropped_id")).agg(F.collect_list("key").alias("keys")))
    min_chars = index.min_chars

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, keys):
            lines = (text or "").split("\n")
            gone = set(gone) if gone is not None else ()
            kept = [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    rows = whole_rows(docs).join(dropped, F.col("doc_id") == F.col("dropped_id"), "left")
    return rows.select("row", "doc_id", clean("text", "keys").alias("result")).select("row", "doc_id", "result.*")
