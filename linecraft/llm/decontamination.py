"""Benchmark passages in documents, found by Wu-Manber search over words.

The patterns are all windows of 13 consecutive words of the benchmark items; a shorter item
is one window.  For each window length a shift table tells, from the last two words read, how far
the search may jump without missing a window; where the jump is zero, a bucket keyed by the same
two words names the windows that may end here, and comparing the words decides.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.llm.common import stored, whole_rows

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 13
#: Bytes of benchmark text that a task searches for at once; more text takes more passes.
PASS_BYTES = 16 << 20


def words_of(text: str | None) -> list[bytes]:
    """Letters and digits in a row, A-Z in lower case; all of non-ASCII counts as letters."""
    return WORD.findall((text or "").encode().lower())


class Patterns:
    """The windows of one length: shifts by last block, and buckets of windows by the same block."""

    def __init__(self, size: int):
        self.size, self.block = size, min(2, size)
        self.longest = size - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = defaultdict(dict)

    def add(self, window: tuple, item: str) -> None:
        for end in range(self.block, self.size + 1):
            block = window[end - self.block:end]
            self.shifts[block] = min(self.shifts.get(block, self.longest), self.size - end)
        self.buckets[window[-self.block:]].setdefault(window, set()).add(item)

    def search(self, words: list[bytes], hit: bytearray, items: set) -> None:
        size, block, longest, shifts = self.size, self.block, self.longest, self.shifts
        end, n = size, len(words)
        while end <= n:
            last = tuple(words[end - block:end])
            shift = shifts.get(last, longest)
            if shift:
                end += shift
                continue
            window = tuple(words[end - size:end])
            found = self.buckets[last].get(window)
            if found:
                hit[end - size:end] = b"\x01" * size
                items |= found
            end += 1


def build_patterns(rows: list[tuple[str, str]]) -> list[Patterns]:
    """``rows`` are (item_id, text)."""
    by_size: dict[int, Patterns] = {}
    for item, text in rows:
        words = words_of(text)
        size = min(WINDOW, len(words))
        if size:
            patterns = by_size.setdefault(size, Patterns(size))
            for start in range(len(words) - size + 1):
                patterns.add(tuple(words[start:start + size]), item)
    return list(by_size.values())


def search_for(part: list[tuple[str, str]]) -> Callable[..., Column]:
    """Marks the words inside any window of ``part`` (item_id, text), on top of what earlier passes marked."""

    @F.pandas_udf("hit binary, items array<string>")
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        patterns = build_patterns(part)
        for batch in batches:
            rows = []
            for text, hit, items in zip(*batch):
                words = words_of(text)
                hit, items = bytearray(hit or len(words)), set(items if items is not None else ())
                for some in patterns:
                    some.search(words, hit, items)
                rows.append((bytes(hit), sorted(items)))
            yield pd.DataFrame(rows, columns=["hit", "items"])

    return search


def either(hits: Column) -> Column:
    """The marks of several passes over one text as one."""

    @F.pandas_udf("binary")
    def merge(several: pd.Series) -> pd.Series:
        return several.map(lambda hits: np.bitwise_or.reduce([np.frombuffer(hit, np.uint8) for hit in hits]).tobytes())

    return merge(hits)


def benchmark_parts(benchmark: DataFrame, pass_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in parts of about ``pass_bytes``, so that neither the driver nor a task holds more at once."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / pass_bytes))
    for part in range(parts):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Each input row in ``row``, with ``hit`` (one byte per word, 1 inside a window) and ``items`` (ids found, sorted).

    ``benchmark`` has (item_id, text).  Null texts have no words; a null item_id counts as the
    empty id.  Every pass searches whole texts for one part of the benchmark.  What a pass finds is stored before the
    next, so a task holds the patterns of one part only; the last pass adds its own to the marks of the others.
    """
    rows = whole_rows(docs).withColumns({"hit": F.lit(None).cast("binary"), "items": F.lit(None).cast("array<string>")})
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    marks, last = [], []
    for part in benchmark_parts(benchmark, pass_bytes):
        if last and part:
            found = keyed.select("doc_id", "text_key", search_for(last)("text", "hit", "items").alias("found"))
            marks.append(stored(found.select("doc_id", "text_key", "found.*").where(F.size("items") > 0)))
        last = part or last
    if marks:
        earlier = (reduce(DataFrame.union, marks).groupBy(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"))
                   .agg(either(F.collect_list("hit")).alias("hit"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
        same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))
        rows = keyed.drop("hit", "items").join(earlier, same, "left")
    return (rows.select("row", "doc_id", search_for(last)("text", "hit", "items").alias("found"))
            .select("row", "doc_id", "found.hit", "found.items"))


def contamination(docs: DataFrame, benchmark: DataFrame, share: int = 20, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``row``, ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated``: at least one word in ``share`` is hit."""
    found = find_benchmark(docs, benchmark, pass_bytes)
    n_hit = F.length(F.replace(F.hex("hit"), F.lit("0"), F.lit("")))
    counted = found.select("row", "doc_id", F.octet_length("hit").cast("long").alias("n_words"), n_hit.cast("long").alias("n_hit"), "items")
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without its contaminated rows; all columns and other rows stay as they are."""
    return contamination(docs, benchmark).where(~F.col("contaminated")).select("row.*")
