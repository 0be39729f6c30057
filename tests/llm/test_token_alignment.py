"""Aligned tokenizers against a walk over both token lists."""

import hashlib
import os
import random
from collections import Counter

import pytest

from linecraft.llm import queries, token_alignment
from linecraft.llm.token_alignment import Vocabularies, align_tokens, compare_tokenizers

SCHEMA = "doc_id long, text string, links string, n_a string"


@pytest.fixture(scope="module")
def files():
    return queries.tokenizer("byte_bpe_50k.json"), queries.tokenizer()


def walk(v, text):
    """Groups as id lists, cut wherever both sides reach the same byte."""
    if not text:
        return []
    sides = v.a.encode(" " + text, add_special_tokens=False).ids, v.b.encode(text)
    spelled = [b"".join(names[i] for i in ids) for names, ids in zip((v.a_bytes, v.b_bytes), sides)]
    if spelled != [(" " + text).encode()] * 2:
        return []
    groups, a, b, at = [([], [])], 0, 0, [0, 0]
    while a < len(sides[0]) or b < len(sides[1]):
        side = int(at[0] > at[1])
        token = sides[side][b if side else a]
        groups[-1][side].append(token)
        at[side] += len((v.b_bytes if side else v.a_bytes)[token])
        a, b = a + 1 - side, b + side
        if at[0] == at[1]:
            groups.append(([], []))
    return groups[:-1]


def test_alignment_equals_walk(spark, files, monkeypatch):
    # Made-up texts: odd white space, marks of both vocabularies, several scripts and a very long text.
    rng = random.Random(8)
    bits = [*"ab cd  \n\n \t.,'s　éß中文ΩЖ▁12\x1c\x00\x85", "<|endoftext|>", "<s>", "'ll", "\r\n", "  ", "the", "ing", "\U0001F600"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(25))) for _ in range(600)] + [None, "", " ", "same words", "same words", "word next " * 20_000]
    docs = spark.createDataFrame([(i, text, "clash", None) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    v = Vocabularies(*files)
    groups = {i: walk(v, text) for i, text in enumerate(texts)}
    links = {i: [(a[-1], b[-1]) for a, b in found] for i, found in groups.items()}
    counts = Counter(link for found in links.values() for link in found)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    joined = {i: ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found) for i, found in groups.items()}
    expected = {i: (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found), sum(counts[link] == highest[link[1]] for link in links[i]),
                    sum(counts[link] for link in links[i]), hashlib.sha256(joined[i].encode()).hexdigest() if found else "") for i, found in groups.items()}
    got = compare_tokenizers(docs, *files).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected and len(got) == len(texts)
    assert {r["doc_id"]: r["groups"] for r in align_tokens(docs.limit(50), *files).collect()}.items() <= joined.items()
    assert compare_tokenizers(docs.limit(0), *files).count() == 0


def test_table_starts_afresh(files, monkeypatch):
    monkeypatch.setattr(token_alignment, "TABLE_CHUNKS", 5)
    table = token_alignment.ChunkTable(Vocabularies(*files))
    texts = [f"some word{i} and more" for i in range(20)]
    one_by_one = [table.align([text])[1][0] for text in texts]
    assert one_by_one == token_alignment.ChunkTable(table.v).align(texts)[1]


def test_delivered_columns(spark, data_root):
    got = queries.aligned_tokens(spark, os.path.join(data_root, "odd"))
    assert got.columns[0] == "doc_id" and dict(got.dtypes)["count_sum"] == "bigint"
