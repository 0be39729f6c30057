"""The text operators against plain Python on small made-up rows."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from linecraft.llm import decontamination, licenses, line_dedup, quality, repeated_text, secret_scan, simhash, token_codec, toxicity, vector_search

SCHEMA = "doc_id long, text string, source string, row string, hit int"


def words(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared lines, empty, null and long texts; two columns named like internal ones."""
    rng = random.Random(5)
    passage, line = words(rng, 60), words(rng, 12)
    texts = [words(rng, 80) for _ in range(12)] + [None, "", " ", "a", "word " * 500, words(rng, 20_000)]
    texts += [texts[0], texts[0], texts[1] + " end", f"{words(rng, 9)} {passage} {words(rng, 9)}", f"{words(rng, 30)} {passage}"]
    texts += [f"{words(rng, 15)}\n  {line.upper()}\n{words(rng, 5)}\n{line}" for _ in range(6)]
    return [(i * 3, text, f"s{i % 3}" if i % 5 else None, "clash", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_text_equals_brute_force(docs, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone[start:start + 100] = b"\x01" * 100
            seen.add(window)
        expected[doc_id] = bytes(byte for byte, cut in zip(data, gone) if not cut)
    got = {row["doc_id"]: bytes(row["kept"]) for row in repeated_text.drop_repeated_text(docs).collect()}
    assert got == expected and any(len(got[i]) < len((text or "").encode()) for i, text, *_ in rows)


def test_common_passage_is_dealt_out(spark):
    """No part gets an anchor from each copy of the passage, and the spans stay the same."""
    rng = random.Random(4)
    passage = words(rng, 60)
    texts = [f"{words(rng, 20)} {passage} {words(rng, 20)}" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    covered = lambda spans: {(row["doc_id"], i) for row in spans.collect() for i in range(row["start"], row["end"])}
    dealt, expected = covered(repeated_text.repeated_spans(docs, part_items=100)), covered(repeated_text.repeated_spans(docs))
    n_bytes = len(passage.encode())
    assert dealt == expected and len(dealt) >= 299 * n_bytes
    anchors = defaultdict(int)
    for row in repeated_text.dealt_anchors(docs, part_items=100).where("kind = 'run'").collect():
        anchors[row["part"]] += len(repeated_text.decode_run(row["data"])[0])
    assert max(anchors.values(), default=0) < 200


def test_merged_runs_are_sorted_with_right_shares():
    rng = random.Random(1)
    runs = []
    for size in (0, 5, 40, 41, 1):
        items = [(bytes(rng.choices(b"ab", k=rng.randrange(1, 30))), b"", 0, 0, i, 0) for i in range(size)]
        runs.append(repeated_text.decode_run(repeated_text.encode_run(items)))
    merged = [(runs[run][0][i], share) for run, i, share in repeated_text.merge_runs([run[:2] for run in runs])]
    assert [text for text, _ in merged] == sorted(text for run in runs for text in run[0])
    assert all(share == len(os.path.commonprefix([a, b])) for (a, _), (b, share) in zip(merged, merged[1:]))


def test_anchor_at_the_edge_of_two_pieces_keeps_all_its_windows():
    """The second document's anchor comes once for each piece, with the offsets of the windows there."""
    text = words(random.Random(6), 40).encode()
    items = [(1, 0, 60, 100), (2, 0, 30, 100), (2, 31, 60, 100)]
    left, share = [text[100 - most:100] for _, _, most, _ in items], np.array([0, 100, 69])
    doc, least, most, at = np.array(items).T
    low, high = repeated_text.repeated_windows(share, left, least, most, doc, at)
    assert list(zip(low.tolist(), high.tolist()))[1:] == [(0, 30), (31, 60)]


def kept_lines(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower() if len(line.strip(" \t\n\x0b\x0c\r")) >= 40 else None
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    return {doc_id: "\n".join(line for line in (text or "").split("\n") if key(line) is None or len(holders[key(line)]) < 5 or max(holders[key(line)]) == doc_id)
            for doc_id, text, *_ in rows}


def cleaned(docs, index):
    return {row["doc_id"]: row["text"] for row in line_dedup.drop_shared_lines(docs, index).collect()}


def test_shared_lines_and_reversible_index(spark, docs, rows):
    index = line_dedup.index_lines(docs)
    assert cleaned(docs, index) == kept_lines(rows)
    last = spark.createDataFrame(rows[-3:], SCHEMA)
    smaller = line_dedup.change_index(index, removed=last)
    assert cleaned(docs, smaller) == {i: text or "" for i, text, *_ in rows}
    assert cleaned(docs, line_dedup.change_index(smaller, added=last)) == kept_lines(rows)


def test_filters_grow_with_the_shared_lines(spark, monkeypatch):
    """Filters made for a few lines take in thousands, stay closed, and let little else pass; so after all have left again."""
    long_line = lambda name, i: f"a line of more than forty characters, {name} {i}"
    texts = lambda first, lines: spark.createDataFrame([(first + i, "\n".join(lines)) for i in range(5)], "doc_id long, text string")
    few, many = texts(0, [long_line("few", i) for i in range(200)]), texts(100, [long_line("many", i) for i in range(9000)])
    other = spark.createDataFrame([(900, "\n".join(long_line("other", i) for i in range(5000)))], "doc_id long, text string")
    closed = lambda index: index.filters.where(F.octet_length("slots") <= 2 * line_dedup.SLOTS).count() == 0
    passed = lambda docs, index: line_dedup.screen(docs, index).count()
    index = line_dedup.index_lines(few)
    grown = line_dedup.change_index(index, added=many)
    assert closed(grown) and passed(many, grown) == 45_000 and passed(few, grown) == 1000 and passed(other, grown) < 50
    shrunk = line_dedup.change_index(grown, removed=many)
    assert closed(shrunk) and passed(few, shrunk) == 1000 and passed(many, shrunk) < 250
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 50)
    dealt = line_dedup.change_index(index, added=many)
    assert dealt.shards == 185 and passed(many, dealt) == 45_000 and passed(few, dealt) == 1000


def test_cuckoo_filter_inserts_and_deletes():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(3000)]
    made = line_dedup.CuckooFilter(keys=3000)
    for key in keys:
        made.insert(key)
    assert not made.open and all(key in made for key in keys)
    for key in keys[:2000]:
        made.delete(key)
    assert all(key in made for key in keys[2000:]) and sum(key in made for key in keys[:2000]) < 20


def test_near_duplicates_equal_brute_force(docs, rows):
    prints = {doc_id: simhash.fingerprint(text or "") for doc_id, text, *_ in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {row["doc_id"]: (row["fingerprint"] % 2**64, row["component_id"]) for row in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], component[i]) for i in prints}
    assert simhash.one_of_each(docs).columns == docs.columns
    assert simhash.one_of_each(docs).count() == len(set(component.values()))


def test_long_chain_of_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {(row["node"], row["root"]) for row in simhash.smallest_reachable(links).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_benchmark_passages(spark, docs, rows):
    source = rows[3][1].split()
    items = [("b", " ".join(source[5:25])), ("a", " ".join(source[40:44])), ("none", "x y z"), ("null", None), ("empty", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {row["doc_id"]: row for row in decontamination.contamination(docs, benchmark).collect()}
    n_words = len(decontamination.words_of(rows[3][1]))
    assert (got[9]["n_words"], got[9]["n_hit"], got[9]["items"], got[9]["contaminated"]) == (n_words, 24, ["a", "b"], True)
    assert sum(row["n_hit"] > 0 for row in got.values()) == 1 and got[36]["n_words"] == 0
    in_parts = {row["doc_id"]: row for row in decontamination.contamination(docs, benchmark, pass_bytes=60).collect()}
    assert in_parts == got
    plan = decontamination.find_benchmark(docs, benchmark, pass_bytes=60)._jdf.queryExecution().optimizedPlan().toString()
    assert len(set(re.findall(r"search\(.*?\)#(\d+)", plan))) == 1, "one plan holds the patterns of several passes"
    assert decontamination.without_contaminated(docs, benchmark).columns == docs.columns


def test_token_round_trip(docs, rows):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    odd = ["  a  b ", "▁x ▁", "a\n b\t", "　ﬁ\x00", " ", "<s> </s>"]
    table = token_codec.WordTable(model_file)
    assert [table.encode(text)[1] for text in odd] == [model.encode(text) for text in odd]
    got = {row["doc_id"]: row for row in token_codec.encode_and_decode(docs, model_file).collect()}
    assert all(got[i]["ids"] == model.encode(text or "") and got[i]["text"] == (text or "") for i, text, *_ in rows)
    assert token_codec.decode(token_codec.encode(docs, model_file), model_file).where("doc_id = 0").first()["text"] == rows[0][1]


def test_secrets_copied_by_many_owners_are_examples(spark):
    """All credentials here are made up."""
    live, example = "Zx9Kq2LmN8pR4tV6wY1bC3", "Aa1Bb2Cc3Dd4Ee5Ff6Gg7Hh8"
    texts = [f"key {live} end", f"see {example}", f"see {example}", "API_KEY = 'abcd1234' token: short AKIAABCDEFGHIJKL " + "0f" * 16, None]
    table = spark.createDataFrame([(i, text, f"owner{i}") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    got = {row["doc_id"]: row["s"] for row in secret_scan.scan_secrets(table).select("doc_id", secret_scan.listed(F.col("secrets")).alias("s")).collect()}
    assert got == {0: "opaque:4:26", 1: "", 2: "", 3: "assign:0:19,access:34:50,hex:51:83", 4: ""}


def test_secrets_copied_within_one_source_are_examples(spark):
    """All credentials here are made up."""
    live, example = "Zx9Kq2LmN8pR4tV6wY1bC3", "Aa1Bb2Cc3Dd4Ee5Ff6Gg7Hh8"
    rows = [(i, f"text {i} {example}", "forum", i // 10) for i in range(20)] + [(i, f"file {i} {live}", "forum", 7) for i in (20, 21)]
    table = spark.createDataFrame(rows + rows[-1:] * 9, "doc_id long, text string, source string, project long")
    for options, found in (({}, {20, 21}), ({"repository": "project", "max_repositories": 1}, {20, 21}), ({"max_repositories": 20}, set(range(22)))):
        secrets = secret_scan.scan_secrets(table, **options).where(F.exists("secrets", lambda s: s["live"]))
        assert {row["doc_id"] for row in secrets.select("doc_id").collect()} == found


def test_licenses(spark):
    texts = ["x " * 50 + "Released under the MIT\nlicense. more", "licensed under the GNU General Public License, version 3.", "the license is under review", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(row["doc_id"], row["license"]) for row in licenses.find_licenses(table).collect()} == {(0, "MIT"), (1, "GPL-3.0")}


def test_neighbouring_notices_of_two_licenses(spark):
    mit = ("Permission is granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
           " (the Software), to deal in the Software without restriction")
    gpl = "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"
    texts = [f"The text is licensed under CC BY 4.0. For the code: {mit}.", f"You may share {gpl}, or any later version. See the GNU General Public License."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(row["doc_id"], row["license"]) for row in licenses.find_licenses(table).collect()} == {(0, "MIT"), (0, "CC-BY-4.0"), (1, "GPL-3.0")}


def test_every_notice_names_its_own_license_only(spark):
    texts = [(name, f"Some words before it. {notice}. Other words follow.") for name, notices in licenses.NOTICES.items() for notice in notices]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    assert {(row["doc_id"], row["license"]) for row in licenses.find_licenses(table).collect()} == {(i, name) for i, (name, _) in enumerate(texts)}
    assert {"LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "CC-BY-SA-4.0", "CC-BY-SA-3.0", "CC0-1.0"} <= set(licenses.NOTICES)


def found_licenses(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(set)
    for row in licenses.find_licenses(table).collect():
        found[row["doc_id"]].add(row["license"])
    return [found[i] for i in range(len(texts))]


def test_named_and_tagged_licenses(spark):
    expected = {
        "// SPDX-License-Identifier: MIT\nint main() {}": {"MIT"},
        "# SPDX-License-Identifier: LGPL-2.1-or-later": {"LGPL-2.1"},
        "/* spdx-license-identifier: BSD-3-Clause */": {"BSD"},
        "This work is licensed under the Apache License 2.0.": {"Apache-2.0"},
        "It is licensed under the terms of the MIT license.": {"MIT"},
        "The pictures are available under CC BY-SA 4.0, the rest is not.": {"CC-BY-SA-4.0"},
        "The tool is released under the GPLv3.": {"GPL-3.0"},
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n Everyone is permitted to copy": {"LGPL-3.0"},
        "distributed under the terms of the GNU General Public License, version 1": set(),
        "SPDX-License-Identifier: LicenseRef-house-rules": set(),
        "The license of the pub was withdrawn under the terms of the contract. " * 3000: set(),
    }
    assert found_licenses(spark, [*expected, *expected]) == [*expected.values(), *expected.values()]


def test_altered_notices_are_found(spark):
    """Full permission texts with three made-up words put in place of others."""
    rng, full = random.Random(8), max(licenses.NOTICES["MIT"], key=len).split()
    texts = []
    for _ in range(60):
        words_ = list(full)
        for at in rng.sample(range(len(words_)), 3):
            words_[at] = "changed"
        texts.append("Terms of use follow. " + " ".join(words_))
    assert sum(found == {"MIT"} for found in found_licenses(spark, texts)) >= 54


@pytest.mark.parametrize("shard_rows", [20, 1000])
def test_top_products_equal_brute_force(spark, shard_rows):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(500)] + [(500 + i, [0.5] * 6) for i in range(40)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = vector_search.whole_numbers(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    got = defaultdict(list)
    for row in vector_search.top_products(table, table.where("vec_id % 50 = 0"), shard_rows=shard_rows).orderBy("query_id", "rank").collect():
        got[row["query_id"]].append((row["score"], row["vec_id"]))
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in vectors}
    assert set(got) == {i for i in whole if i % 50 == 0}
    for query, found in got.items():
        assert found == sorted(((int(v @ whole[query]), i) for i, v in whole.items() if i != query), key=lambda x: (-x[0], x[1]))[:5]


def test_maximal_segments():
    assert toxicity.segments([(0, 2.0), (1, 2.0), (30, 3.0)], 0.3) == [(4.0, 0, 2), (3.0, 30, 31)]
    score, first, end = toxicity.segments([(0, 2.0), (2, 2.0)], 0.3)[0]
    assert (round(score, 6), first, end) == (3.7, 0, 3)


def test_learned_scores_on_held_out_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    seen = docs.join(F.broadcast(labels.where(held)), "doc_id").select("doc_id", "text")
    for scored, label in ((quality.score_quality(seen, quality.train_quality(docs, labels.where(~held))), "quality"),
                          (toxicity.score_toxicity(seen, toxicity.train_toxicity(docs, labels.where(~held))), "toxic")):
        right = scored.join(labels, "doc_id").groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("share")).collect()
        assert all(row["share"] > 0.8 for row in right), (label, right)


def test_repeated_rows_and_missing_ids(spark):
    """A row stored twice is no copy of itself, and a row without a doc_id is not lost.  The password is made up."""
    rng = random.Random(8)
    one, other = words(rng, 60) + " password = abcd1234efgh", words(rng, 60)
    rows = [(1, one), (1, one), (2, f"{other} {one}"), (None, other), (None, other + " token: 99887766aa"), (3, None), (3, None)]
    docs = spark.createDataFrame([(i, text, "s") for i, text in rows], "doc_id long, text string, source string").repartition(4)
    n_bytes, start = len(one.encode()), len(other.encode()) + 1
    cut = sorted(((row["doc_id"] or 0, [tuple(span) for span in row["spans"]]) for row in repeated_text.drop_repeated_text(docs).collect()))
    assert cut == [(0, []), (0, []), (1, []), (1, []), (2, [(start, start + n_bytes)]), (3, []), (3, [])]
    found = sorted((row["doc_id"] or 0, len(row["secrets"])) for row in secret_scan.scan_secrets(docs).collect())
    assert found == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 1), (3, 0), (3, 0)]
    assert sorted(row["doc_id"] or 0 for row in simhash.one_of_each(docs).collect()) == [0, 0, 1, 1, 2, 3, 3]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = vector_search.whole_numbers(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    results = [repeated_text.drop_repeated_text(none), line_dedup.drop_shared_lines(none, line_dedup.index_lines(none)), simhash.near_duplicates(none),
               decontamination.contamination(none, benchmark), secret_scan.scan_secrets(none), licenses.find_licenses(none),
               quality.score_quality(none, quality.train_quality(none, labels)), toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)),
               vector_search.top_products(vectors, vectors)]
    assert [result.count() for result in results] == [0] * len(results)
    assert quality.score_quality(docs, quality.train_quality(docs, labels)).count() == docs.count()
