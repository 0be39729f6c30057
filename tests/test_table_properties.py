"""Properties the jobs without a DuckDB statement must hold on the real tables."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from linecraft.plans import cooccurrence, flights, text
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_merged_stripes_equal_whole_corpus(spark, tables):
    merged = cooccurrence.merge_stripes(spark, tables)
    whole = cooccurrence.stripes_as_text(cooccurrence.cooccurrence_stripes(spark, tables))
    assert sorted(rows_of(cooccurrence.stripes_as_text(merged).select("word", "stripe"))) == sorted(rows_of(whole))
    marg = {r.word: r.total for r in cooccurrence.cooccurrence_marginals(spark, tables).collect()}
    assert all(marg[r.word] == r.total for r in merged.select("word", "total").collect())


def test_stripes_top_equals_pairs_top(spark, tables):
    a = rows_of(cooccurrence.top_cooccurrence_stripes(spark, tables))
    b = rows_of(cooccurrence.top_cooccurrence_pairs(spark, tables))
    assert a == b and len(a) == 100


def test_distinct_estimate_within_three_percent(spark, tables):
    est = {r.source: (r.tokens, r.distinct_est) for r in text.distinct_words_approx(spark, tables).collect()}
    tok = text.tokenize(spark, tables).withColumn("source", F.get(F.split("file_name", "/"), 1))
    exact = {r.source: (r["count"], r.d) for r in
             tok.groupBy("source").agg(F.count(F.lit(1)).alias("count"), F.countDistinct("token").alias("d")).collect()}
    exact[None] = (tok.count(), tok.select("token").distinct().count())
    assert set(est) == set(exact)
    for src, (n, d) in exact.items():
        assert est[src][0] == n and abs(est[src][1] - d) <= 0.03 * d


def test_frequent_words_rule(spark, tables):
    counts = {r.word: r.n for r in text.word_count(spark, tables).collect()}
    total = sum(counts.values())
    got = {r.word: r.n_est for r in text.frequent_words_approx(spark, tables).collect()}
    assert {w for w, n in counts.items() if n >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0009 * total and abs(n - counts[w]) <= 0.0001 * total for w, n in got.items())


def test_taxi_percentile_ranks(spark, tables):
    moves = flights.taxi_movements(spark, tables).toPandas()
    got = {r.airport: r for r in flights.airport_taxi_median_approx(spark, tables).collect()}
    for airport, group in moves.groupby("airport"):
        values = sorted(group["minutes"])
        m = len(values)
        r = got[airport]
        assert r.movements == m
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * m


def test_sampled_top_pairs_are_real_pairs(spark, tables):
    got = cooccurrence.top_cooccurrence_pairs_approx(spark, tables).collect()
    exact = {(r.word, r.neighbor): r.rf for r in cooccurrence.cooccurrence_relative_frequency(spark, tables).collect()}
    errors = [abs(r.rf - exact[r.word, r.neighbor]) for r in got]
    assert len(got) == 100 and sum(error <= 0.1 for error in errors) >= 70
    assert [r.rank for r in got] == list(range(1, 101))


def test_landing_lag_is_consistent(spark, tables):
    rows = flights.flight_file_landing_lag(spark, tables).collect()
    con = duckdb.connect()
    path = os.path.join(tables, "flight_lines.parquet")
    files = dict(con.execute(f"SELECT file_name, min(landed_at) FROM read_parquet('{path}') GROUP BY 1").fetchall())
    assert {r.file_name for r in rows} == set(files)
    assert all(r.landed_at == files[r.file_name] for r in rows)
