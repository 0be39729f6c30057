"""Lasting changes in a carrier's on-time rate."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.operators.flights import ON_TIME_MAX_DELAY


def best_periods(flights: np.ndarray, on_time: np.ndarray, penalty: float) -> list[int]:
    """Where periods start in a daily series so that their squared errors, and ``penalty`` for each, add up to the least.

    The best cut up to a day extends the best cut up to an earlier one.  An earlier day that already costs more than the
    whole best cut can never start the last period again, so it is dropped; the result stays exact.
    """
    n, k = (np.concatenate([[0], np.cumsum(values)]).astype(float) for values in (flights, on_time))
    least, came_from = np.zeros(len(n)), np.zeros(len(n), int)
    least[0] = -penalty
    starts = np.array([0])
    for end in range(1, len(n)):
        size, hits = n[end] - n[starts], k[end] - k[starts]
        cost = least[starts] + hits * (size - hits) / size
        best = cost.argmin()
        least[end], came_from[end] = cost[best] + penalty, starts[best]
        starts = np.append(starts[cost <= least[end]], end)
    found, end = [], len(n) - 1
    while end:
        end = came_from[end]
        found.append(int(end))
    return found[::-1]


def on_time_periods(flights: DataFrame, max_delay: int = ON_TIME_MAX_DELAY) -> DataFrame:
    """``(carrier, first_day, last_day, flights, on_time_rate)``: each carrier's days cut into periods of steady performance.

    A period costs the squared differences of its flights (on time: 1, late: 0) from their mean, and each further period the logarithm of the carrier's
    flights; the cut with the least total is returned.  Flights without an ``arr_delay`` or a ``day`` don't count.

    Flights shrink to one row per carrier and day first, so a carrier's whole history is a few
    thousand rows however much it flies.
    """
    days = (flights.where("arr_delay is not null and day is not null").groupBy("carrier", "day")
            .agg(F.count("*").alias("flights"), F.sum((F.col("arr_delay") <= max_delay).cast("long")).alias("on_time")))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = best_periods(days["flights"].to_numpy(), days["on_time"].to_numpy(), math.log(days["flights"].sum()))
        periods = [days.iloc[start:end] for start, end in zip(starts, [*starts[1:], len(days)])]
        return pd.DataFrame([(p["carrier"].iloc[0], p["day"].iloc[0], p["day"].iloc[-1], p["flights"].sum(), p["on_time"].sum() / p["flights"].sum()) for p in periods],
                            columns=["carrier", "first_day", "last_day", "flights", "on_time_rate"])

    return days.groupBy("carrier").applyInPandas(cut, "carrier string, first_day date, last_day date, flights long, on_time_rate double")
