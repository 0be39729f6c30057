import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linecraft.operators import cooccurrence as ops
from linecraft.operators import line_pairs
from linecraft.plans.cooccurrence import stripes_as_text
from tests.helpers import corpus, landed

LINES = ["a b a c", "a b", "x x", "hi, é a\tb z"]


def brute_force(lines, k=100):
    """Pair scores computed line by line in plain Python."""
    n, total = {}, {}
    for line in lines:
        words = [w for w in line.split(" ") if w and all(c.isascii() and (c.isalnum() or c == "_") for c in w)]
        counts = {}
        for w in words:
            counts[w] = counts.get(w, 0) + 1
        for a, ca in counts.items():
            total[a] = total.get(a, 0) + ca * (len(words) - ca)
            for b, cb in counts.items():
                if a != b:
                    n[(a, b)] = n.get((a, b), 0) + ca * cb
    scored = [(n[p] / total[p[0]], p[0], p[1], n[p], total[p[0]]) for p in n]
    scored.sort(reverse=True)
    return [(i + 1, w, nb, c, t, rf) for i, (rf, w, nb, c, t) in enumerate(scored[:k])], total


def test_fixture_scores(spark):
    got = [tuple(r) for r in ops.top_cooccurrence_pairs(corpus(spark, LINES)).collect()]
    assert got == [(1, "b", "a", 3, 4, 0.75), (2, "c", "a", 2, 3, pytest.approx(2 / 3)),
                   (3, "a", "b", 3, 5, 0.6), (4, "a", "c", 2, 5, 0.4),
                   (5, "c", "b", 1, 3, pytest.approx(1 / 3)), (6, "b", "c", 1, 4, 0.25)]


def test_marginals_include_lonely_words(spark):
    got = {r.word: r.total for r in ops.cooccurrence_marginals(corpus(spark, LINES)).collect()}
    assert got == {"a": 5, "b": 4, "c": 3, "x": 0, "z": 0}


def test_stripes(spark):
    got = {r.word: r.stripe for r in stripes_as_text(ops.cooccurrence_stripes(corpus(spark, LINES))).collect()}
    assert got == {"a": "b:3,c:2", "b": "a:3,c:1", "c": "a:2,b:1"}


def test_merge_of_shards_equals_whole(spark):
    whole = corpus(spark, LINES)
    parts = [ops.cooccurrence_stripes(corpus(spark, [line])) for line in LINES]
    merged = stripes_as_text(ops.merge_stripes(*parts)).collect()
    direct = stripes_as_text(ops.cooccurrence_stripes(whole)).collect()
    assert sorted((r.word, r.stripe) for r in merged) == sorted((r.word, r.stripe) for r in direct)
    totals = {r.word: r.total for r in ops.merge_stripes(*parts).collect()}
    assert totals == {"a": 5, "b": 4, "c": 3}


def test_ties_order_later_keys_first(spark):
    got = [(r.word, r.neighbor) for r in ops.top_cooccurrence_pairs(corpus(spark, ["p q", "r s"]), k=3).collect()]
    assert got == [("s", "r"), ("r", "s"), ("q", "p")]


def test_line_words(spark):
    got = sorted(tuple(r) for r in ops.line_words(corpus(spark, ["b a b  c_1 é", "", "hi,"])).collect())
    assert got == [("corpus/news/b0/doc_1.txt", 0, "a", 1, 4), ("corpus/news/b0/doc_1.txt", 0, "b", 2, 4),
                   ("corpus/news/b0/doc_1.txt", 0, "c_1", 1, 4)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pruned_top_k_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(40)] + ["x", "y"]
    lines = []
    for _ in range(120):
        size = rnd.choice([0, 1, 2, 3, 5, 8, 30])
        words = [rnd.choice(vocab[: rnd.choice([3, 10, 42])]) for _ in range(size)]
        lines.append(" ".join(words) + rnd.choice(["", " ", " é", " hi,"]))
    lines += ["x y"] * 3  # repeated lines count each time
    expected, _ = brute_force(lines, k=10)
    df = corpus(spark, lines)
    for fn in (ops.top_cooccurrence_pairs, ops.top_cooccurrence_stripes):
        got = [tuple(r) for r in fn(df, k=10).collect()]
        assert [g[:5] for g in got] == [e[:5] for e in expected]
        assert [g[5] for g in got] == pytest.approx([e[5] for e in expected])


def test_counts_are_symmetric_and_rf_sums_to_one(spark):
    df = corpus(spark, ["a b a c", "a b", "c d d d", "b c"])
    counts = {(r.word, r.neighbor): r.n for r in ops.cooccurrence_counts(df).collect()}
    assert all(counts[(b, a)] == n for (a, b), n in counts.items())
    sums = ops.cooccurrence_relative_frequency(df).groupBy("word").agg(F.sum("rf").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in sums)


def test_results_do_not_depend_on_partitioning(spark):
    lines = landed(spark, {f"corpus/s/b/d{i}.txt": ["a b c a", "b c d"] for i in range(6)})
    one = sorted(tuple(r) for r in ops.cooccurrence_counts(lines.coalesce(1)).collect())
    many = sorted(tuple(r) for r in ops.cooccurrence_counts(lines.repartition(7)).collect())
    assert one == many


def test_top_pairs_are_the_same_without_broadcasts(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    rng = random.Random(4)
    lines = [" ".join(rng.choices("abcdefgh", k=6)) for _ in range(60)]
    spark.conf.set(setting, "-1")
    try:
        top = ops.top_cooccurrence_pairs(corpus(spark, lines), 9)
        got = [tuple(row) for row in top.collect()]
        assert "BroadcastHashJoin" not in top._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert got == brute_force(lines, 9)[0]


def test_each_pair_is_summed_once(spark):
    lines = landed(spark, {"f": ["b a b", "a c", "b b", "a b"]})
    once = {(r.word, r.neighbor, r.n) for r in ops.pair_counts(lines).collect()}
    assert once == {("a", "b", 3), ("a", "c", 1)}
    assert {tuple(r) for r in ops.cooccurrence_counts(lines).collect()} == once | {(b, a, n) for a, b, n in once}


def test_stored_stripes_merge_only_words_that_can_lead(spark, monkeypatch):
    merged, merge = [], ops._merged_entries
    monkeypatch.setattr(ops, "_merged_entries", lambda stripes: merged.append(stripes) or merge(stripes))
    parts = ["a b", "a b", "c d e f g", "c h"], ["a b", "e c g h", "d f"]
    top = ops.top_pairs_of_stripes(*[ops.cooccurrence_stripes(corpus(spark, part)) for part in parts], k=2)
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [(1, "b", "a", 3, 3, 1.0), (2, "a", "b", 3, 3, 1.0)]
    assert {r.word for r in merged[0].collect()} == {"a", "b"}


def shuffles(result):
    return result._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_pairs_are_shuffled_once(spark):
    assert shuffles(ops.cooccurrence_relative_frequency(corpus(spark, LINES))) == 1


def test_pairs_summed_in_small_parts(monkeypatch):
    monkeypatch.setattr(line_pairs, "MOST_PAIRS", 5)
    monkeypatch.setattr(line_pairs, "ROW_PAIRS", 2)
    rng = random.Random(3)
    lines = [rng.choices("abcdefgh", k=rng.randrange(9)) for _ in range(40)]
    batches = [pa.RecordBatch.from_arrays([pa.array(lines[i:i + 7], pa.list_(pa.string()))], ["words"]) for i in range(0, 40, 7)]
    parts = [row for batch in line_pairs.pairs_of_lines(batches) for row in batch.to_pylist()]
    assert max(len(row["neighbors"]) for row in parts) == 2
    parts.sort(key=lambda row: row["word"])
    types = pa.schema(list(zip(["word", "neighbors", "counts"], line_pairs.PART_TYPES)))
    batches = [pa.RecordBatch.from_pylist(parts[i:i + 3], types) for i in range(0, len(parts), 3)]
    merged = [row for batch in line_pairs.one_row_per_word(batches) for row in batch.to_pylist()]
    assert len(merged) == len({row["word"] for row in merged})
    got = {(row["word"], b): n for row in merged for b, n in zip(row["neighbors"], row["counts"], strict=True)}
    assert got == {(a, b): n for _, a, b, n, _, _ in brute_force([" ".join(line) for line in lines])[0]}


def test_stripes_are_shuffled_once(spark):
    assert shuffles(ops.cooccurrence_stripes(corpus(spark, LINES))) == 1


def test_stripes_merge_without_a_row_for_each_entry(spark):
    shards = [spark.createDataFrame(rows, "word string, stripe map<string,bigint>") for rows in
              ([("a", {"b": 1, "c d": 2}), ("e", {"a": 5})], [("a", {"b": 3}), ("f", {"": 1})])]
    merged = ops.merge_stripes(*shards)
    assert "Generate" not in merged._jdf.queryExecution().executedPlan().toString()
    assert {r.word: (r.stripe, r.total) for r in merged.collect()} == {"a": ({"b": 4, "c d": 2}, 6), "e": ({"a": 5}, 5), "f": ({"": 1}, 1)}


def test_best_neighbor_needs_no_sort_of_pairs(spark):
    best = ops.top_neighbor_per_word(corpus(spark, ["b a c", "b c", "d a", "d"]))
    assert "Aggregate" not in best._jdf.queryExecution().executedPlan().toString()
    assert {r.word: (r.neighbor, r.n, r.total) for r in best.collect()} == {"a": ("b", 1, 3), "b": ("c", 2, 3), "c": ("b", 2, 3), "d": ("a", 1, 1)}
