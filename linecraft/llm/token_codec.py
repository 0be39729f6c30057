"""SentencePiece ids of whole texts, each distinct marked word segmented once.

SentencePiece turns spaces into markers and merges characters into pieces.  Where no piece of a
vocabulary holds a marker after another character, no merge crosses the start of a run of
markers, so a text's ids are those of its marked words in a row.  Words repeat: each task keeps a table
from marked word to ids, segments only words it has not met, and joins the ids back by
position.  A vocabulary with pieces across markers is applied to whole texts instead.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
#: Words in a task's table before it starts afresh; a word costs about 250 bytes.
TABLE_WORDS = 200_000


class WordTable:
    """Marked word -> its ids, as a tuple and as comma-joined text."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splits = not any(MARK in piece.lstrip(MARK) for piece in pieces) and self.model.encode("a") == self.model.encode("a ")[:-1]
        self.words: dict[str, tuple[str, tuple[int, ...]]] = {}

    def marked_words(self, text: str) -> list[str]:
        """The text behind its leading marker, cut before every run of markers."""
        if not text:
            return []
        text = " " + text.replace(MARK, " ")
        if "  " in text or text[-1] == " ":
            return MARKED_WORD.findall(text)
        return [" " + word for word in text[1:].split(" ")]

    def learn(self, words: set[str]) -> None:
        """Segment the words that the table lacks.  The model itself puts the first marker back."""
        if len(self.words) > TABLE_WORDS:
            self.words = {}
        new = [word for word in words if word not in self.words]
        for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1)):
            ids = ids or [self.model.piece_to_id(MARK)]
            self.words[word] = (",".join(map(str, ids)), tuple(ids))

    def encode(self, text: str) -> tuple[str, list[int]]:
        """The text's ids, comma-joined and as a list."""
        if not self.splits:
            ids = self.model.encode(text, num_threads=1)
            return ",".join(map(str, ids)), ids
        words = self.marked_words(text)
        try:
            found = [self.words[word] for word in words]
        except KeyError:
            self.learn(set(words))
            found = [self.words[word] for word in words]
        ids: list[int] = []
        for _, part in found:
            ids += part
        return ",".join([joined for joined, _ in found]), ids


def over_texts(model_file: str, schema: str, of_ids: Callable[[WordTable, str, list[int]], tuple]) -> Callable[[str], Column]:
    names = [field.split()[0] for field in schema.split(", ")]

    @F.pandas_udf(schema)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model_file)
        for texts in batches:
            yield pd.DataFrame([of_ids(table, *table.encode(text or "")) for text in texts], columns=names)

    return apply


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids``: each whole text's ids, without begin or end ids.  Null texts count as empty: no ids.

    ``model_file`` must exist under the same path on every executor.
    """
    ids = over_texts(model_file, "ids array<int>", lambda table, joined, found: (found,))
    return docs.select("doc_id", ids("text")["ids"].alias("ids"))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``ids``; null counts as no ids."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            yield pd.Series([model.decode([int(i) for i in ids]) if ids is not None and len(ids) else "" for ids in batch], dtype=object)

    return encoded.select("doc_id", texts("ids").alias("text"))


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids``, their number ``n_tokens`` and the ``text`` decoded from them, for every whole text."""

    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable(model_file)
        for batch in batches:
            for start in range(0, len(batch), 200):  # ids take several times the room of their text
                some = batch[start:start + 200]
                ids = [table.encode(text or "")[1] for text in some["text"]]
                yield pd.DataFrame({"doc_id": some["doc_id"].to_numpy(), "ids": [np.array(i, np.int32) for i in ids],
                                    "n_tokens": [len(i) for i in ids], "text": [table.model.decode(i) if i else "" for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(both, "doc_id long, ids array<int>, n_tokens long, text string")


def round_trip(table: WordTable, joined: str, ids: list[int]) -> tuple:
    decoded = table.model.decode(ids) if ids else ""
    return len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def token_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document, the number of ids, their SHA-256 (decimal, comma-joined) and that of the text decoded from them."""
    digest = over_texts(model_file, "n_tokens long, ids_sha256 string, decoded_sha256 string", round_trip)
    return docs.select("doc_id", digest("text").alias("result")).select("doc_id", "result.*")
