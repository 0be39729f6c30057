"""Periods of steady performance against the cost of every possible cut."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from linecraft.operators.trends import on_time_periods

SCHEMA = "carrier string, day date, arr_delay int"


def cost(days, starts):
    """Total cost of a cut, from each day's list of 0 and 1."""
    total = 0.0
    for start, end in zip(starts, [*starts[1:], len(days)]):
        values = [value for day in days[start:end] for value in day]
        mean = sum(values) / len(values)
        total += sum((value - mean) ** 2 for value in values) + math.log(sum(map(len, days)))
    return total


def by_day(rows):
    found = defaultdict(lambda: defaultdict(list))
    for carrier, day, delay in rows:
        if day is not None and delay is not None:
            found[carrier][day].append(int(delay <= 5))
    return found


def test_no_cut_is_better(spark):
    rng = random.Random(6)
    rows = [("steady", dt.date(2004, 1, 1), 5), ("none", None, 3), ("none", dt.date(2004, 1, 1), None)]
    for carrier, shares in {"falls": (0.9, 0.2), "back": (0.1, 0.9, 0.1), "": (0.5,)}.items():
        for i in range(11):
            share = shares[i * len(shares) // 11]
            rows += [(carrier, dt.date(2004, 2, 1) + dt.timedelta(days=3 * i), 0 if rng.random() < share else 6) for _ in range(rng.randrange(1, 12))]
    periods = defaultdict(list)
    for row in on_time_periods(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect():
        periods[row["carrier"]].append(row)
    history = by_day(rows)
    assert periods.keys() == history.keys()
    for carrier, found in periods.items():
        days = sorted(history[carrier])
        values = [history[carrier][day] for day in days]
        found.sort(key=lambda row: row["first_day"])
        starts = [days.index(row["first_day"]) for row in found]
        cuts = [(0, *more) for n in range(len(days)) for more in combinations(range(1, len(days)), n)]
        assert cost(values, starts) == pytest.approx(min(cost(values, cut) for cut in cuts), rel=1e-9)
        for row, start, end in zip(found, starts, [*starts[1:], len(days)]):
            inside = [value for day in values[start:end] for value in day]
            assert (row["last_day"], row["flights"]) == (days[end - 1], len(inside)) and row["on_time_rate"] == pytest.approx(sum(inside) / len(inside))
    assert len(periods["falls"]) > 1 and on_time_periods(spark.createDataFrame([], SCHEMA)).count() == 0
