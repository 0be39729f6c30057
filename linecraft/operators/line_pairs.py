"""Sums of word pairs in NumPy, for batches of lines and for the rows that Spark brings together by word.

Both steps give ``PARTS`` rows: a word, some of its neighbors, and how often it meets each.  A
task holds about ``MOST_PAIRS`` pairs at once, and all neighbors of the word it is at.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Executors get these functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS = "word string, neighbors array<string>, counts array<bigint>"
PART_TYPES = [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
MOST_PAIRS = 4_000_000
#: Rows are cut after so many pairs, so that a batch of rows with frequent words stays small.
ROW_PAIRS = 1000


def _encoded(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each text, in order of appearance, and the texts of the numbers."""
    encoded = texts.dictionary_encode("encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _summed(left: np.ndarray, right: np.ndarray, times: np.ndarray, words: pa.Array, neighbors: pa.Array, cut: int | None = None) -> pa.RecordBatch:
    """Rows in order of ``left``, with ``times`` summed for each pair and rows cut at each ``cut``-th pair."""
    pair = left * len(neighbors) + right
    order = np.argsort(pair)
    pair = pair[order]
    at = np.flatnonzero(np.diff(pair, prepend=-1))
    sums = np.add.reduceat(times[order], at) if len(at) else times
    left, right = np.divmod(pair[at], max(len(neighbors), 1))
    begins = np.diff(left, prepend=-1) != 0
    if cut:
        begins[::cut] = True
    rows = np.flatnonzero(begins)
    offsets = pa.array(np.append(rows, len(left)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(left[rows])), pa.ListArray.from_arrays(offsets, neighbors.take(pa.array(right))),
         pa.ListArray.from_arrays(offsets, pa.array(sums, pa.int64()))], ["word", "neighbors", "counts"])


def pairs_of_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of different words on each line, both ways; the only column holds the words of a line, repeats included."""
    held, pairs = [], 0
    for batch in batches:
        held.append(batch.column(0))
        pairs += int((_lengths(held[-1]) ** 2).sum())
        if pairs >= MOST_PAIRS:
            yield from _pairs(pa.concat_arrays(held))
            held, pairs = [], 0
    if held:
        yield from _pairs(pa.concat_arrays(held))


def _pairs(lines: pa.Array) -> Iterator[pa.RecordBatch]:
    codes, words = _encoded(lines.flatten())
    # One entry for each different word of a line, and how often it stands there.
    entries, times = np.unique(np.repeat(np.arange(len(lines)), _lengths(lines)) * len(words) + codes, return_counts=True)
    line, word = np.divmod(entries, max(len(words), 1))
    first = np.searchsorted(line, line)
    size = np.searchsorted(line, line, "right") - first
    ends, start = np.cumsum(size), 0
    while start < len(word):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - size[start] + MOST_PAIRS, "right")))
        n = size[start:stop]
        a = np.repeat(np.arange(start, stop), n)
        b = np.arange(len(a)) + np.repeat(first[start:stop] - np.cumsum(n) + n, n)
        a, b = a[a != b], b[a != b]
        yield _summed(word[a], word[b], times[a] * times[b], words, words, ROW_PAIRS)
        start = stop


def one_row_per_word(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums rows that are sorted by word; each word then has one row."""
    held, pairs, most = [], 0, MOST_PAIRS
    for batch in batches:
        held.append(batch)
        pairs += len(batch.column(2).flatten())
        if pairs >= most:
            merged = _merged(held)
            yield merged.slice(0, len(merged) - 1)
            # More rows of the last word may follow.
            held = [merged.slice(len(merged) - 1)]
            pairs = len(held[0].column(2).flatten())
            most = max(MOST_PAIRS, 2 * pairs)
    if held:
        yield _merged(held)


def _merged(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows, neighbors, counts = (pa.concat_arrays([batch.column(i).cast(kind) for batch in batches]) for i, kind in enumerate(PART_TYPES))
    left, words = _encoded(rows)
    right, texts = _encoded(neighbors.flatten())
    return _summed(np.repeat(left, _lengths(neighbors)), right, counts.flatten().to_numpy(), words, texts)
