"""Bytes of documents that repeat earlier text, found by merging sorted suffixes of all documents.

A string counts as repeated if all its 100 bytes occur earlier.  Sorting every suffix would move a hundred
times the text, so only anchors are sorted: each 100-byte window names one of its 69 grams of 32
bytes, the one with the smallest hash, and equal windows name equal grams at the same offset.  A
gram met once in the corpus clears all its windows.  For the others, every task sorts its suffixes
from the anchor on, front-codes the sorted run (each suffix as the length it shares with the one before and the
rest) and sends it to the gram's part.  There a loser tree merges the runs.  It knows how long a
prefix each suffix shares with the last one it put out, so it never compares those bytes again, and the shared
lengths it passes on tell which windows are equal to the right of the anchor; sorting the left sides tells the rest.

A gram of a very common passage would bring one part more anchors than a task can hold.  The windows of such grams
are dealt out one by one instead, each by a hash of its bytes, and a task sends only the earliest place of each.
"""

from __future__ import annotations

import hashlib
import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.common import stored

WINDOW, GRAM = 100, 32
GRAMS = WINDOW - GRAM + 1
#: Marks on a place: its gram is known to repeat; it need not meet the gram's other places.
KNOWN, APART = 1 << 61, 1 << 62
#: Positions take the low bits while the smallest hash is sought, so the leftmost of equals wins.
PLACE_BITS = 26
PIECE = 1 << 25
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's gram hash and position, and the least and greatest offset from a window's start to it."""
    parts = [anchors_of_piece(text[start:start + PIECE + WINDOW - 1], start) for start in range(0, max(1, len(text) - WINDOW + 1), PIECE)]
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def anchors_of_piece(text: bytes, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    n = len(text) - GRAM + 1
    if len(text) < WINDOW:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int64))
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    hashes = words[:n] * MIX[0]
    for i in (1, 2, 3):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[8 * i:8 * i + n]
        hashes *= MIX[i]
    hashes ^= hashes >> np.uint64(32)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~low) | np.arange(n, dtype=np.uint64)
    width = 1
    while width < GRAMS:
        step = min(width, GRAMS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    own = at[first]
    # 48 bits travel; grams that fall together by chance are told apart by their bytes later.
    return hashes[own].view(np.int64) >> 16, own + base, own - last, own - first


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's UTF-8 bytes, compressed for the shuffle."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: zstandard.compress((text or "").encode(), 3))

    return docs.select("doc_id", pack("text").alias("packed"))


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its anchors whose gram the corpus holds more than once: the arrays ``grams`` and ``places`` (position and offsets)."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch[start:start + 500]
                found = [anchors((text or "").encode()) for text in some["text"]]
                gram, at, least, most = (np.concatenate([f[i] for f in found]) for i in range(4))
                # Only the first of a gram's places among these texts has to meet those from elsewhere.
                _, first, which, count = np.unique(gram, return_index=True, return_inverse=True, return_counts=True)
                apart = np.where(first[which] == np.arange(len(gram)), 0, APART)
                place = at << 16 | least << 8 | most | apart | np.where(count[which] > 1, KNOWN, 0)
                yield pd.DataFrame({"gram": gram, "doc_id": np.repeat(some["doc_id"].to_numpy(), [len(f[0]) for f in found]), "place": place})

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by gram; the last one waits for the next batch."""
        held, again = None, False
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pd.concat([held, batch])
            same = rows["gram"].to_numpy()[1:] == rows["gram"].to_numpy()[:-1]
            keep = np.append(again, same) | np.append(same, False) | (rows["place"].to_numpy() & KNOWN > 0)
            yield rows[:-1][keep[:-1]]
            held, again = rows[-1:], bool(keep[-1])
        if held is not None and again:
            yield held

    rows = "gram long, doc_id long, place long"
    found = docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInPandas(find, rows)
    meeting = F.when(F.col("place") >= APART, F.xxhash64("doc_id", "place")).otherwise(F.col("gram"))
    place = F.col("place").bitwiseAND(F.lit(KNOWN - 1))
    return (found.repartition(meeting).sortWithinPartitions("gram").mapInPandas(neighbours, rows)
            .groupBy("doc_id").agg(F.collect_list(F.struct("gram", place.alias("place"))).alias("anchors"))
            .select("doc_id", F.col("anchors.gram").alias("grams"), F.col("anchors.place").alias("places")))


def common(a: bytes, b: bytes, at: int) -> int:
    """How long a prefix ``a`` and ``b`` share, given that they share ``at`` bytes."""
    while a[at:at + 16] == b[at:at + 16] and at < len(a) and at < len(b):
        at += 16
    end = min(len(a), len(b))
    while at < end and a[at] == b[at]:
        at += 1
    return min(at, end)


def unlike(items: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """``items``, sorted, without those equal to another but for their place; and the repeated spans (doc_id, start, end) of these.

    ``items`` are (suffix, left side, least and greatest offset, doc_id, position).  The earliest of equals stays.
    An item given twice, from a repeated row, counts once.
    """
    items.sort()
    kept, spans = [], []
    before: tuple = ()
    for item in items:
        if item[:4] != before[:4]:
            kept.append(item)
        elif item[4:] != before[4:]:
            _, _, least, most, doc_id, at = item
            spans.append((doc_id, at - most, at - least + WINDOW))
        before = item
    return kept, spans


def earliest_windows(windows: Iterator[tuple]) -> tuple[dict, list[tuple]]:
    """The earliest place (doc_id, start) of each window, given as (key, place), and the spans of its other places."""
    first, spans = {}, []
    for key, place in windows:
        other = first.setdefault(key, place)
        if other != place:
            first[key], (doc_id, start) = min(other, place), max(other, place)
            spans.append((doc_id, start, start + WINDOW))
    return first, spans


def windows_of(items: list[tuple]) -> Iterator[tuple]:
    """Every window that names one of the anchors, as (bytes, place)."""
    for suffix, left, least, most, doc_id, at in items:
        around = left + suffix
        for start in range(most - least + 1):
            yield around[start:start + WINDOW], (doc_id, at - most + start)


def packed_rows(rows: list) -> bytes:
    return zstandard.compress(pickle.dumps(rows), 3)


def unpacked_rows(data: bytes) -> list:
    return pickle.loads(zstandard.decompress(data))


def encode_run(items: list[tuple]) -> bytes:
    """Items as in ``unlike``, sorted and front-coded."""
    items.sort()
    shared, tails, before = [], [], b""
    for suffix, *_ in items:
        length = common(before, suffix, 0)
        shared.append(length)
        tails.append(suffix[length:])
        before = suffix
    return packed_rows([shared, tails, [item[1:] for item in items]])


def decode_run(run: bytes) -> tuple[list[bytes], list[int], list[tuple]]:
    shared, tails, kept = unpacked_rows(run)
    suffixes, before = [], b""
    for length, tail in zip(shared, tails):
        before = before[:length] + tail
        suffixes.append(before)
    return suffixes, shared, kept


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Run, index and the prefix shared with the suffix put out before, in the order of all suffixes.

    A loser tree: every inner node holds the run that lost there and how many bytes its suffix shares with the
    winner's.  Of two suffixes, the one that shares more with the last output comes first; only
    equal shares are compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [suffixes[0] if suffixes else None for suffixes, _ in runs] + [None] * (size - len(runs))
    index, losers = [0] * size, [(0, 0)] * size

    def play(a: int, share_a: int, b: int, share_b: int) -> tuple[int, int, int, int]:
        """Winner and loser with their shares; the loser's is then with the winner."""
        left, right = heads[a], heads[b]
        if right is None or left is not None and share_a > share_b:
            return a, share_a, b, share_b
        if left is None or share_b > share_a:
            return b, share_b, a, share_a
        both = common(left, right, share_a)
        return (a, share_a, b, both) if left[both:both + 1] <= right[both:both + 1] else (b, share_b, a, both)

    winners = [(run, 0) for run in range(size)]
    level = size
    while level > 1:
        level //= 2
        above = []
        for i in range(level):
            a, share_a, b, share_b = play(*winners[2 * i], *winners[2 * i + 1])
            losers[level + i] = (b, share_b)
            above.append((a, share_a))
        winners = above
    run, share = winners[0]
    while heads[run] is not None:
        yield run, index[run], share
        index[run] += 1
        suffixes, shared = runs[run]
        more = index[run] < len(suffixes)
        heads[run], share = (suffixes[index[run]], shared[index[run]]) if more else (None, 0)
        node = (run + size) // 2
        while node:
            run, share, *losers_own = play(run, share, *losers[node])
            losers[node] = tuple(losers_own)
            node //= 2


def repeated_windows(share: np.ndarray, left: list[bytes], least: np.ndarray, most: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in merged order, the least and greatest offset at which their window occurs earlier; least is above if none does.

    Two windows at the same offset are equal if their suffixes share the rest of the window and their left sides share ``offset`` bytes.
    """
    n = len(share)
    sides = np.frombuffer(b"".join(side[::-1].ljust(72, b"\0") for side in left), np.uint8).reshape(n, 72)
    order = np.lexsort(sides.view(">u8").T[::-1])
    differ = sides[order][1:] != sides[order][:-1]
    left_share = np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), 72))
    by_place = np.lexsort((least, at, doc))
    # A repeated row brings the same places again, which are not earlier ones.  An anchor at the edge of two pieces comes twice, with other offsets.
    by_place = by_place[np.append(True, np.any([np.diff(column[by_place]) != 0 for column in (doc, at, least, most)], axis=0))]
    low, high = np.full(n, WINDOW), np.full(n, -1)
    for offset in range(GRAMS):
        has = by_place[(least[by_place] <= offset) & (offset <= most[by_place])]
        if len(has) < 2:
            continue
        side = np.empty(n, np.int64)
        side[order] = np.cumsum(left_share < offset) if offset else 0
        same = np.cumsum(share < WINDOW - offset) * (n + 1) + side
        _, first = np.unique(same[has], return_index=True)
        later = np.delete(has, first)
        low[later], high[later] = np.minimum(low[later], offset), offset
    return low, high


def dealt_anchors(docs: DataFrame, part_items: int) -> DataFrame:
    """What has to meet in each ``part``, as ``data`` of a ``kind``: a sorted "run" of anchors, "windows" of common grams, or "spans" already found.

    A gram is common if it has more than ``part_items`` anchors.
    """
    places = stored(repeated_anchors(docs))
    total = places.agg(F.sum(F.size("places"))).first()[0] or 0
    # Either way gives the same spans, so a sample of about a thousand anchors for each common gram is enough to choose.
    rate = min(1.0, 1000 / part_items)
    sampled = places.select(F.explode("grams").alias("gram")).where(F.rand(1) < rate).groupBy("gram").count()
    often = {row["gram"]: row["count"] / rate for row in sampled.where(F.col("count") > part_items * rate).collect()} if total > part_items else {}
    # About every 35th window names a new anchor.
    parts = int((total + GRAMS // 2 * sum(often.values())) // part_items + 1)

    def sort_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                runs: dict[int, list] = {}
                common_items: list[tuple] = []
                for doc_id, data, grams, places in batch[start:start + 2000][["doc_id", "packed", "grams", "places"]].itertuples(index=False):
                    text = zstandard.decompress(data)
                    for gram, place in zip(grams.tolist(), places.tolist()):
                        at, least, most = place >> 16, place >> 8 & 255, place & 255
                        items = common_items if gram in often else runs.setdefault(zlib.crc32(text[at:at + GRAM]) % parts, [])
                        items.append((text[at:at + WINDOW - least], text[at - most:at], least, most, doc_id, at))
                rows, spans = [], []
                for part, items in runs.items():
                    kept, copies = unlike(items)
                    rows.append((part, "run", encode_run(kept)))
                    spans += copies
                kept, copies = unlike(common_items)
                first, others = earliest_windows(windows_of(kept))
                dealt: dict[int, list] = {}
                for window, place in first.items():
                    key = hashlib.blake2b(window, digest_size=16).digest()
                    dealt.setdefault(int.from_bytes(key[:8]) % parts, []).append((key, place))
                rows += [(part, "windows", packed_rows(windows)) for part, windows in dealt.items()]
                # Copies met here are known to repeat; any part can pass them on.
                if spans := spans + copies + others:
                    data = packed_rows(spans)
                    rows.append((zlib.crc32(data) % parts, "spans", data))
                yield pd.DataFrame(rows, columns=["part", "kind", "data"])

    return packed(docs).join(places, "doc_id").mapInPandas(sort_runs, "part int, kind string, data binary")


def repeated_spans(docs: DataFrame, part_items: int = 100_000) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of byte runs that lie in repeated windows; runs may overlap.

    About ``part_items`` anchors or windows meet in one part.
    """

    def merge(batch: pd.DataFrame) -> pd.DataFrame:
        of_kind = lambda kind: batch["data"][batch["kind"] == kind]
        spans = [span for data in of_kind("spans") for span in unpacked_rows(data)]
        spans += earliest_windows(window for data in of_kind("windows") for window in unpacked_rows(data))[1]
        found = [np.array(spans, np.int64).reshape(-1, 3)]
        runs = [decode_run(data) for data in of_kind("run")]
        if runs:
            rows = [(share, *runs[run][2][i]) for run, i, share in merge_runs([run[:2] for run in runs])]
            share, left, *numbers = zip(*rows)
            least, most, doc, at = (np.array(column, np.int64) for column in numbers)
            low, high = repeated_windows(np.array(share), left, least, most, doc, at)
            hit = low <= high
            found.append(np.column_stack((doc[hit], (at - high)[hit], (at - low)[hit] + WINDOW)))
        return pd.DataFrame(np.concatenate(found), columns=["doc_id", "start", "end"])

    return dealt_anchors(docs, part_items).groupBy("part").applyInPandas(merge, "doc_id long, start long, end long")


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the ``kept`` bytes and the removed ``spans`` (start, end), which neither touch nor overlap.

    A byte goes if some 100 bytes around it also start earlier: in a smaller doc_id, or before in the same text.
    Null texts count as empty; rows without a doc_id keep their text and take no part.  Repeated rows are one document, given back as often.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))

    @F.pandas_udf("n_bytes long, kept binary, spans array<struct<start:long,end:long>>")
    def cut(packs: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for data, runs in zip(packs, found):
            text, spans = zstandard.decompress(data), []
            for start, end in sorted((run["start"], run["end"]) for run in runs) if runs is not None else ():
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], end)
                else:
                    spans.append({"start": start, "end": end})
            edges = [0, *[edge for span in spans for edge in (span["start"], span["end"])], len(text)]
            rows.append((len(text), b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), spans))
        return pd.DataFrame(rows, columns=["n_bytes", "kept", "spans"])

    return packed(docs).join(spans, "doc_id", "left").select("doc_id", cut("packed", "found").alias("result")).select("doc_id", "result.*")
