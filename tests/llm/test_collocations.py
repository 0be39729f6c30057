"""Phrases per language against counts over all phrases in plain Python."""

import os
import random
import re
from collections import Counter, defaultdict

from linecraft.llm import collocations, queries

SCHEMA = "lang string, text string, phrase string, n int"


def expected(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    result = []
    for lang, count in counts.items():
        phrases = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        inside = {phrase[i:j] for phrase, a in phrases.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
                  if j - i < len(phrase) and a >= phrases[phrase[i:j]]}
        ranked = []
        for phrase, a in phrases.items():
            if phrase not in inside:
                score, k = min((1000 * a * words[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def found(df):
    return sorted(map(tuple, df.collect()))


def test_random_texts_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARE", 50)
    monkeypatch.setattr(collocations, "TEXT_BYTES", 3000)
    rng = random.Random(1)
    bits = ["a", "b", "A", "the", "x\x01", "é", "q\x00", " ", "\t", ". ", "\n", "  ", "\x0b", "z"]
    rows = [(rng.choice(["en", None, "", "de"]), rng.choice([None, "", "".join(rng.choice(bits) + rng.choice([" ", ""]) for _ in range(60))])) for _ in range(900)]
    rows += [("en", "over and over " * 3000), ("en", "one"), ("en", "...")]
    docs = spark.createDataFrame([(*row, "clash", None) for row in rows], SCHEMA)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        assert found(collocations.collocations(docs, least=4, top=50)) == expected(rows, 4, 50)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_odd_table(spark, data_root):
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).collect()]
    got = found(queries.common_phrases(spark, os.path.join(data_root, "odd")))
    assert got == expected(rows, 100, 2000) and got
