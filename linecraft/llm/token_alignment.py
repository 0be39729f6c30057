"""How two tokenizers cut the same text: groups of tokens that cover the same bytes, and which tokens stand for each other.

Two tokens overlap if they share a byte.  Every token points to the farthest-right token that
overlaps it; following the pointers by doubling leads each token to the last token of its
group, where both tokenizers cut at the same byte.  The last tokens of a group on
both sides end together and count as a link between their ids.

Neither tokenizer merges across a space or line break that follows another character, so a text is cut there into
chunks.  Chunks repeat: each task keeps a table of chunks and aligns only those it has not met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linecraft.llm.token_codec import MARK, WordTable
from linecraft.session import stored

#: White space, then other characters; a tab or a rarer space does not end a chunk.
CHUNK = re.compile(r"\s*\S*(?:[^\S \n]\s*\S*)*")
#: Characters that only some libraries take for white space; texts with them are one chunk.
UNSURE_SPACE = re.compile("[\x1c-\x1f\x85᠎​﻿]")
#: Chunks in a task's table before it starts afresh; a chunk costs about 400 bytes.
TABLE_CHUNKS = 200_000
#: Texts that are aligned together.
TEXTS = 100
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>"


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte: itself if it has a shape, else the next from U+0100 on."""
    shaped = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in shaped]
    return {chr(byte): byte for byte in shaped} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class Vocabularies:
    """The bytes of every token on both sides, and all id pairs whose tokens can end together.

    Of two tokens that end at the same byte, one is the end of the other.  So the possible pairs
    number at most the bytes of both vocabularies, however large the corpus is; a pair's place in ``pairs`` is its code.
    """

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True  # their strings in a text are text
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        symbols = byte_symbols()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode() for i, piece in enumerate(pieces)]
        self.chunked = WordTable(piece_model).splits and not any("\n" in piece for piece in pieces)
        by_bytes: tuple[dict, dict] = ({}, {})
        for found, side in zip(by_bytes, (self.a_bytes, self.b_bytes)):
            for i, token in enumerate(side):
                found.setdefault(token, []).append(i)
        codes = {i << 32 | j for i, token in enumerate(self.a_bytes) for cut in range(len(token)) for j in by_bytes[1].get(token[cut:], ())}
        codes |= {i << 32 | j for j, token in enumerate(self.b_bytes) for cut in range(1, len(token)) for i in by_bytes[0].get(token[cut:], ())}
        self.pairs = np.sort(np.fromiter(codes, np.int64, len(codes)))


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For tokens that end at these bytes, first those of A, then those of B: the number of the B token that ends their group."""
    n, b = len(a_ends), np.arange(len(b_ends))
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    successor = np.concatenate([n + over_a, np.where(a_ends[over_b] == b_ends, n + b, over_b)])
    while True:
        further = successor[successor]
        if np.array_equal(further, successor):
            return successor - n
        successor = further


class ChunkTable:
    """Chunk -> its groups as text, the numbers of its tokens and groups, and the codes of its links."""

    def __init__(self, vocabularies: Vocabularies):
        self.v = vocabularies
        self.a_size, self.b_size = (np.array([len(token) for token in side]) for side in (vocabularies.a_bytes, vocabularies.b_bytes))
        self.marker = vocabularies.b.piece_to_id(MARK)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.sizes, self.links = array("q"), array("i")  # n_a, n_b, n_groups, start of links

    def chunks(self, text: str) -> list[str]:
        """The text behind its leading space, in chunks.  Texts with a literal marker have none: it can't come back."""
        if not text or MARK in text:
            return []
        text = " " + text
        return [text] if not self.v.chunked or UNSURE_SPACE.search(text) else CHUNK.findall(text)[:-1]

    def b_ids(self, chunks: list[str]) -> list[list[int]]:
        """The model puts a marker before each text: the chunk's own first space, or one to take away again."""
        ids = self.v.b.encode([chunk[1:] if chunk[0] == " " else chunk for chunk in chunks], num_threads=1)
        return [(i or [self.marker]) if chunk[0] == " " else i[1:] for chunk, i in zip(chunks, ids)]

    def spelled(self, chunks: list[str], a_ids: list[list[int]], b_ids: list[list[int]]) -> list[bool]:
        """Whether the tokens of both sides spell out each chunk."""
        spell = lambda side, rows: [b"".join([side[i] for i in ids]) for ids in rows]
        return [chunk.encode() == a == b for chunk, a, b in zip(chunks, spell(self.v.a_bytes, a_ids), spell(self.v.b_bytes, b_ids))]

    def learn(self, chunks: list[str]) -> None:
        a_ids, b_ids = [e.ids for e in self.v.a.encode_batch_fast(chunks, add_special_tokens=False)], self.b_ids(chunks)
        good = self.spelled(chunks, a_ids, b_ids)
        if not all(good):
            self.known |= {chunk: -1 for chunk, fine in zip(chunks, good) if not fine}
            chunks, a_ids, b_ids = (list(compress(rows, good)) for rows in (chunks, a_ids, b_ids))
            if not chunks:
                return
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        b_last = np.unique(last_of_group(a_ends, b_ends))
        a_last = np.searchsorted(a_ends, b_ends[b_last])
        links = np.searchsorted(self.v.pairs, a[a_last] << 32 | b[b_last])
        a_text, b_text = (list(map(str, ids.tolist())) for ids in (a, b))
        groups, i, j = [], 0, 0
        for i_end, j_end in zip((a_last + 1).tolist(), (b_last + 1).tolist()):
            groups.append(f"{a_text[i] if i_end == i + 1 else ','.join(a_text[i:i_end])}|{b_text[j] if j_end == j + 1 else ','.join(b_text[j:j_end])}")
            i, j = i_end, j_end
        n_a, n_b = list(map(len, a_ids)), list(map(len, b_ids))
        ends = np.searchsorted(b_last, np.cumsum(n_b)).tolist()  # groups end with their chunk at the latest
        start, base = 0, len(self.links)
        for chunk, in_a, in_b, end in zip(chunks, n_a, n_b, ends):
            self.known[chunk] = len(self.texts)
            self.texts.append(";".join(groups[start:end]))
            self.sizes.extend((in_a, in_b, end - start, base + start))
            start = end
        self.links.frombytes(links.astype(np.int32).tobytes())

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Per text the numbers of A tokens, B tokens and groups, and the groups; for all texts in a row the codes of their links."""
        if len(self.known) > TABLE_CHUNKS:
            self.clear()
        chunks = [self.chunks(text) for text in texts]
        new = set().union(*chunks).difference(self.known)
        if new:
            self.learn(list(new))
        found = [[self.known[chunk] for chunk in row] for row in chunks]
        found = [[] if -1 in row else row for row in found]
        groups = [";".join([self.texts[i] for i in row]) for row in found]
        sizes = np.array(self.sizes).reshape(-1, 4)[np.fromiter(chain.from_iterable(found), np.int64)]
        upto = np.concatenate([[[0, 0, 0]], np.cumsum(sizes[:, :3], axis=0)])
        totals = np.diff(upto[np.cumsum([0, *map(len, found)])], axis=0)
        n, start = sizes[:, 2], sizes[:, 3]
        places = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        return totals, groups, np.array(self.links, np.int32)[places]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Every whole text cut by a byte-level tokenizer (A) and a SentencePiece model (B), and both cuts aligned.

    Returns ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``groups`` as ``a1,a2|b1;a3|b2,b3`` (ids in order);
    and ``links``, one code per group for the pair of ids that ends it.  Both sides see the text behind one space.
    Null and empty texts have no tokens, nor have texts that either side's tokens do not spell out exactly.
    Both files must exist under the same path on every executor.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table = ChunkTable(Vocabularies(byte_tokenizer, piece_model))
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                some = batch.slice(start, TEXTS)
                totals, groups, links = table.align([text or "" for text in some["text"].to_pylist()])
                ends = pa.array(np.concatenate([[0], np.cumsum(totals[:, 2])]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], *[pa.array(column) for column in totals.T], pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, pa.array(links))],
                    [name.split()[0] for name in ALIGNED.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """``code`` and ``n``: how many links of the corpus join each pair of ids.  Each task sends one row per pair at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch["links"].flatten().to_numpy(zero_copy_only=False), minlength=len(total))
            found[:len(total)] += total
            total = found
        codes = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), pa.array(total[codes], pa.int64())], ["code", "n"])

    return aligned.select("links").mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


def link_scores(aligned: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``aligned`` with, instead of the codes, how far each text's links are the corpus's usual ones.

    ``n_links``; ``n_best``, those whose pair is the most frequent one of its B id (ties included); and ``count_sum``, the links' corpus-wide
    counts added up.  ``aligned`` is read twice, so store it first.  The counts sent to all tasks are
    bounded by the vocabularies.
    """
    pairs = Vocabularies(byte_tokenizer, piece_model).pairs
    counted = count_links(aligned).toPandas()
    counts = np.zeros(len(pairs), np.int64)
    counts[counted["code"]] = counted["n"]
    of_b = pairs & 0xFFFFFFFF
    highest = np.zeros(of_b.max() + 1, np.int64)
    np.maximum.at(highest, of_b, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[of_b]))
    kept = [field for field in aligned.schema if field.name != "links"]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept) + ", n_links long, n_best long, count_sum long"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links = batch["links"].flatten().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(batch["links"].value_lengths().to_numpy(zero_copy_only=False))])
            sums = [np.diff(np.concatenate([[0], np.cumsum(value[links])])[ends]) for value in (counts, best)]
            yield pa.RecordBatch.from_arrays([*[batch[field.name] for field in kept], pa.array(np.diff(ends)), pa.array(sums[1]), pa.array(sums[0])],
                                             [*[field.name for field in kept], "n_links", "n_best", "count_sum"])

    return aligned.select(*[field.name for field in kept], "links").mapInArrow(score, schema)


def compare_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Per text the numbers and a digest of the aligned groups, and how usual its links are."""
    aligned = align_tokens(docs, byte_tokenizer, piece_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    slim = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "token-links")
    return link_scores(slim, byte_tokenizer, piece_model)
