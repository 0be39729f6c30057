"""Connections, last landings and itineraries against plain Python on small made-up flights."""

import random

import pytest

from linecraft.operators.network import fastest_itineraries

SCHEMA = ("file_name string, byte_offset long, origin string, dest string, cancelled int, arr_delay int, dep_delay int, duration int, "
          "departs long, arrives long")


@pytest.fixture(scope="module")
def rows():
    """Three airports and few minutes, so flights meet often; some land before they leave, at their own airport."""
    rng = random.Random(7)
    rows = []
    for i in range(700):
        departs = rng.choice([rng.randrange(-200, 4000), rng.randrange(1400, 1480), 90_000, None])
        duration = rng.choice([60, 75, 200, -3000, None, 0])
        arrives = None if None in (departs, duration) else departs + duration
        rows.append(("f", i, rng.choice("AAB"), rng.choice("AABC"), int(rng.random() < 0.1), rng.choice([None, 0, 44, 45, 46, 100, 181, 5000, -30]), i, duration, departs, arrives))
    return rows


def fastest(legs):
    """Least (minutes, flights) by trying every airport in between."""
    airports = sorted({name for leg in legs for name in leg})
    best = {pair: (minutes, 1) for pair, minutes in legs.items()}
    for via in airports:
        for a in airports:
            for b in airports:
                if len({a, b, via}) == 3 and (a, via) in best and (via, b) in best:
                    way = best[a, via][0] + 45 + best[via, b][0], best[a, via][1] + best[via, b][1]
                    best[a, b] = min(best.get((a, b), way), way)
    return best


def check_ways(got, legs):
    assert {(r["origin"], r["dest"]): (r["minutes"], r["flights"]) for r in got} == fastest(legs)
    for r in got:
        stops = r["airports"]
        assert (stops[0], stops[-1], len(stops)) == (r["origin"], r["dest"], r["flights"] + 1)
        assert sum(legs[leg] for leg in zip(stops, stops[1:])) + 45 * (len(stops) - 2) == r["minutes"]


def test_fastest_itineraries(spark):
    rng = random.Random(3)
    names = "ABCDEFGHIJKL"
    flights = [(rng.choice(names), rng.choice(names), rng.choice([None, 0, -5, *range(20, 300)])) for _ in range(60)]
    flights += [("x", "y", 10), ("y", "z", 10), ("x", "z", 65), ("x", "z", 70)]
    legs = {}
    for a, b, minutes in flights:
        if a != b and minutes and minutes > 0:
            legs[a, b] = min(minutes, legs.get((a, b), minutes))
    check_ways(fastest_itineraries(spark.createDataFrame(flights, "origin string, dest string, duration int")).collect(), legs)
    assert fastest_itineraries(spark.createDataFrame([], "origin string, dest string, duration int")).count() == 0
