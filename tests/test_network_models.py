"""Airport groups, adjusted carrier rates and word vectors against small dense computations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from linecraft.operators.adjusted import carrier_on_time_adjusted
from linecraft.operators.network import airport_groups
from linecraft.operators.word_vectors import _in_place, _times, word_vectors
from linecraft.sources import distinct_flights, read_lines_table, scheduled_flights
from tests.helpers import corpus


def modularity(routes, group):
    total, inside, ends = sum(routes.values()), Counter(), Counter()
    for (a, b), n in routes.items():
        ends[group[a]] += n
        ends[group[b]] += n
        inside[group[a]] += n * (group[a] == group[b])
    return sum(inside[g] / total - (e / (2 * total)) ** 2 for g, e in ends.items())


def merged_one_by_one(routes):
    """The grouping that always merges the best pair of all."""
    total, links, ends = sum(routes.values()), defaultdict(Counter), Counter()
    for (a, b), n in routes.items():
        links[a][b] += n
        links[b][a] += n
        ends[a] += n
        ends[b] += n
    group = {airport: airport for airport in ends}
    while True:
        gain, a, b = max(((n - ends[a] * ends[b] / (2 * total), a, b) for a in links for b, n in links[a].items() if a < b), default=(0, "", ""))
        if gain <= 1e-12:
            return group
        for other, n in links.pop(b).items():
            del links[other][b]
            if other != a:
                links[a][other] += n
                links[other][a] += n
        ends[a] += ends.pop(b)
        group = {airport: a if g == b else g for airport, g in group.items()}


def check_groups(flights):
    routes = Counter(tuple(sorted(row)) for row in flights.select("origin", "dest").collect() if row[0] != row[1])
    found = airport_groups(flights).collect()
    group = dict(map(tuple, found))
    assert len(group) == len(found) and set(group) == {airport for route in routes for airport in route}
    assert all(name == min(a for a in group if group[a] == name) for name in group.values())
    assert modularity(routes, group) >= 0.95 * modularity(routes, merged_one_by_one(routes))
    return group


def test_airport_groups(spark):
    rng = random.Random(3)
    rows = [("A", "A"), ("lone", "pair")]
    for group in "xyz":
        rows += [(f"{group}{rng.randrange(8)}", f"{group}{rng.randrange(8)}") for _ in range(150)]
    rows += [(f"{rng.choice('xyz')}{rng.randrange(8)}", f"{rng.choice('xyz')}{rng.randrange(8)}") for _ in range(30)]
    group = check_groups(spark.createDataFrame(rows, "origin string, dest string"))
    assert group["lone"] == group["pair"] == "lone"
    assert airport_groups(spark.createDataFrame([("A", "A")], "origin string, dest string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_airport_groups_of_landed_flights(spark, data_root, scale):
    check_groups(distinct_flights(read_lines_table(spark, f"{data_root}/{scale}", "flight_lines")).where("cancelled != 1"))


def check_adjusted(flights):
    rows = [tuple(row) for row in flights.where("arr_delay is not null and hour is not null").select("carrier", "origin", "dest", "hour", "arr_delay").collect()]
    columns = {key: at for at, key in enumerate(sorted({(i, row[i]) for row in rows for i in range(4)}))}
    x, y = np.zeros((len(rows), len(columns) + 1)), np.array([float(row[4] <= 5) for row in rows])
    x[:, -1] = 1
    for at, row in enumerate(rows):
        x[at, [columns[i, row[i]] for i in range(4)]] = 1
    penalty = np.eye(x.shape[1])
    penalty[-1, -1] = 0
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    carrier = x[:, :-1][:, [at for (i, _), at in columns.items() if i == 0]]
    names = [name for i, name in columns if i == 0]
    own = effects[:len(names)]
    others = (x @ effects - carrier @ own).mean()
    got = {row["carrier"]: row for row in carrier_on_time_adjusted(flights).collect()}
    assert set(got) == set(names)
    for at, name in enumerate(names):
        mine = carrier[:, at] == 1
        assert got[name]["flights"] == mine.sum()
        assert got[name]["on_time_rate"] == pytest.approx(y[mine].mean(), abs=1e-12)
        assert got[name]["adjusted_rate"] == pytest.approx(others + own[at], abs=1e-7)


def test_carrier_on_time_adjusted(spark, data_root):
    schema = "carrier string, origin string, dest string, hour int, arr_delay int"
    rng = random.Random(5)
    rows = [(rng.choice(["P", "Q", ""]), rng.choice("ABC"), rng.choice("ABCD"), rng.randrange(4), rng.randrange(12)) for _ in range(200)]
    check_adjusted(spark.createDataFrame(rows + [("P", "A", "B", None, 1), ("none", "A", "B", 3, None)], schema))
    check_adjusted(spark.createDataFrame([("P", "A", "B", 1, 0), ("Q", "A", "B", 1, 0)], schema))
    assert carrier_on_time_adjusted(spark.createDataFrame([], schema)).count() == 0
    check_adjusted(scheduled_flights(read_lines_table(spark, f"{data_root}/sf0.001", "flight_lines")))


def check_vectors(lines, texts, min_total, size=50):
    n = Counter()
    for text in texts:
        words = Counter(text.split(" "))
        for a, b in combinations(words, 2):
            n[a, b] += words[a] * words[b]
            n[b, a] += words[a] * words[b]
    total = Counter()
    for (a, _), count in n.items():
        total[a] += count
    names = sorted(word for word in total if total[word] >= min_total)
    everything = sum(total.values())
    matrix = np.array([[max(0.0, np.log(n[a, b] * everything / (total[a] * total[b]))) if n[a, b] else 0.0 for b in names] for a in names])
    got = {row["word"]: row for row in word_vectors(lines, min_total=min_total).collect()}
    assert sorted(got) == names
    vectors, contexts = (np.array([got[word][column] for word in names]) for column in ("vector", "context"))
    assert vectors.shape == contexts.shape == (len(names), size) and np.isfinite(vectors).all() and np.isfinite(contexts).all()
    least = (np.linalg.svd(matrix, compute_uv=False)[size:] ** 2).sum()
    assert ((matrix - vectors @ contexts.T) ** 2).sum() <= least + 0.01 * (matrix ** 2).sum()


def test_word_vectors(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 150}" for _ in range(rng.randrange(1, 9))) for _ in range(1500)]
    check_vectors(corpus(spark, texts), texts, 30)
    few = ["a b", "b c", "c d", "d a", "a b"]
    check_vectors(corpus(spark, few), few, 1)
    assert word_vectors(corpus(spark, ["a", ""])).count() == 0


def test_pairs_stay_in_place(spark, scratch):
    spark.createDataFrame([("a", "b", 1.0), ("b", "a", 2.0)], "word string, neighbor string, strength double").write.parquet(f"{scratch}/pairs")
    pairs = _in_place(spark.read.parquet(f"{scratch}/pairs"))
    assert pairs.count() == 2
    product = _times(pairs, spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, 4.0])], "word string, v array<double>"), 2)
    # Only the vectors and the sums are shuffled.
    assert product._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") == 2
    assert {r["word"]: r["v"] for r in product.collect()} == {"a": [3.0, 4.0], "b": [2.0, 4.0]}
    pairs.unpersist()
