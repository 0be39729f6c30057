import pytest
from pyspark.sql import functions as F

from linecraft.functions import clean_token
from linecraft.operators import text as ops
from tests.helpers import corpus

LINES = ["the cat, a dog", "the cat sat", "the dog", "solo", ""]


def test_clean_token_rules(spark):
    cases = {"“;Ét.oi.lesdgeere;.": "Ét.oi.lesdgeere", "$12345,": "12345", "1234": "1234",
             "don't": "don't", "(U.S.)": "U.S", "x_": "x_", "a": "", "a.": "", "é!": "", "--": "",
             "ét": "ét", "ab ": "ab"}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", clean_token(F.col("t")).alias("c"))
    assert {r.t: r.c for r in df.collect()} == cases


def test_tokens_keep_vertical_tab_and_no_break_space(spark):
    lines = corpus(spark, ["a\u000bb c d\te　f  g\fh"])
    got = [(r.pos, r.token) for r in ops.tokenize(lines).orderBy("pos").collect()]
    assert got == [(0, "a\u000bb"), (1, "c d"), (2, "e　f"), (3, "g"), (4, "h")]


def test_word_count(spark):
    got = {r.word: r.n for r in ops.word_count(corpus(spark, LINES)).collect()}
    assert got == {"the": 3, "dog": 2, "cat,": 1, "cat": 1, "a": 1, "sat": 1, "solo": 1}


def test_bigram_relative_frequency(spark):
    got = {(r.word, r.neighbor): r.rf for r in ops.bigram_relative_frequency(corpus(spark, LINES)).collect()}
    assert got == pytest.approx({("the", "cat,"): 1 / 3, ("the", "cat"): 1 / 3, ("the", "dog"): 1 / 3,
                                 ("cat,", "a"): 1.0, ("a", "dog"): 1.0, ("cat", "sat"): 1.0})


def test_clean_bigrams_break_on_rejected_tokens(spark):
    got = {(r.word, r.neighbor): r.n for r in ops.clean_bigram_counts(corpus(spark, LINES)).collect()}
    assert got == {("the", "cat"): 2, ("cat", "sat"): 1, ("the", "dog"): 1}


def test_top_bigram_labels(spark):
    top = ops.top_bigrams(corpus(spark, LINES), min_total=1).collect()
    assert [(r.rank, r.label, r.pct) for r in top] == [
        (1, "cat sat(1/1)", 100.0), (2, "the cat(2/3)", 66.66666666666667), (3, "the dog(1/3)", 33.333333333333336)]


def test_support_threshold_boundary(spark):
    lines = corpus(spark, ["aa bb"] * 150 + ["cc dd"] * 149)
    assert [tuple(r) for r in ops.top_bigrams(lines).collect()] == [(1, "aa bb(150/150)", 100.0)]


def test_most_likely_next_word_ties_to_smallest(spark):
    got = {r.word: (r.neighbor, r.n, r.total) for r in ops.most_likely_next_word(corpus(spark, LINES)).collect()}
    assert got["the"] == ("cat", 1, 3)


def test_repeated_lines_count_each_time(spark):
    got = {r.word: r.n for r in ops.word_count(corpus(spark, ["x y", "x y"])).collect()}
    assert got == {"x": 2, "y": 2}


def test_source_and_frequent_words(spark):
    lines = corpus(spark, ["a b a"], "corpus/news/b/doc.txt").unionByName(corpus(spark, ["a c"], "flat.txt"))
    got = {(r.source, r.word): r.n for r in ops.word_count_by_source(lines).collect()}
    assert got == {("news", "a"): 2, ("news", "b"): 1, (None, "a"): 1, (None, "c"): 1}
    freq = {r.word: r.n_est for r in ops.frequent_words(lines, share=0.3).collect()}
    assert freq == {"a": 3}


def test_distinct_estimate_is_close(spark):
    lines = corpus(spark, [" ".join(f"w{i}_{j}" for j in range(100)) for i in range(200)])
    rows = {r.source: (r.tokens, r.distinct_est) for r in ops.distinct_words_estimate(lines).collect()}
    tokens, est = rows[None]
    assert tokens == 20000 and abs(est - 20000) <= 600
