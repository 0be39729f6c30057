"""Alerts for airports where most arrivals of a day are late, raised while the day's flight files still land."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linecraft.operators.flights import ON_TIME_MAX_DELAY
from linecraft.sources.flights import parse_arrivals

ALERT_SCHEMA = "airport string, day date, raised_at timestamp, flights bigint, late bigint"
DAY_MS = 86_400_000
#: Airports share this many groups per month.
AIRPORT_GROUPS = 32
#: A flight as the state keeps it: its airport (its place in the group's list) and day of the month as one number, when its file landed, the hash of its line, and whether it was late.
FLIGHT = np.dtype([("place", "i4"), ("landed", "i8"), ("flight", "S16"), ("late", "?")])


def _starts(values: np.ndarray) -> np.ndarray:
    """Whether each of the sorted ``values`` differs from the one before."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def airport_delay_alerts(lines: DataFrame, min_flights: int = 5, max_delay: int = ON_TIME_MAX_DELAY, open_days: int = 60) -> DataFrame:
    """``(airport, day, raised_at, flights, late)``: one row per airport and day once most of at least ``min_flights`` arrivals are late.

    ``lines`` is a stream of landed flight lines; whole files must arrive in the order of ``landed_at``, and files
    that landed together in one micro-batch.  A repeated line counts once.  Files that land over ``open_days`` after a day no longer
    count for it, so its state is forgotten when the watermark passes that time.

    State is kept by month for groups of airports, not for each airport's day: Python then gets few large groups instead of very many small ones.
    It holds the flights of days without an alert, and the days that have one.
    """
    arrivals = (parse_arrivals(lines).where("arr_delay is not null and day is not null")
                .where(F.col("landed_at") <= F.col("day").cast("timestamp") + F.make_dt_interval(F.lit(open_days)))
                .withWatermark("landed_at", "1 day")
                .select(F.trunc("day", "month").alias("month"), F.pmod(F.xxhash64("airport"), F.lit(AIRPORT_GROUPS)).alias("part"), "landed_at",
                        "airport", F.dayofmonth("day").alias("day"), F.unix_micros("landed_at").alias("landed"), F.unhex(F.md5("line")).alias("flight"),
                        (F.col("arr_delay") > max_delay).alias("late"), F.unix_millis(F.last_day("day").cast("timestamp")).alias("last_day_ms")))

    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        names, known, raised = state.get if state.exists else ([], b"", b"")
        airports, raised = {name: i for i, name in enumerate(names)}, np.frombuffer(raised, "i4")
        parts, closes = [np.frombuffer(known, FLIGHT)], 0
        for batch in batches:
            if len(batch):
                closes = int(batch["last_day_ms"].iloc[0]) + (open_days + 1) * DAY_MS
                part = np.empty(len(batch), FLIGHT)
                part["place"] = [airports.setdefault(name, len(airports)) * 32 + day for name, day in zip(batch["airport"], batch["day"], strict=True)]
                for name in ("landed", "flight", "late"):
                    part[name] = batch[name].to_numpy()
                parts.append(part[~np.isin(part["place"], raised)])
        flights = np.concatenate(parts)
        # Of repeated lines the one that landed first counts.
        flights = flights[np.lexsort((flights["landed"], flights["flight"]))]
        flights = flights[_starts(flights["flight"])]
        flights = flights[np.lexsort((flights["landed"], flights["place"]))]
        place, landed, at = flights["place"], flights["landed"], np.arange(len(flights))
        first = np.maximum.accumulate(np.where(_starts(place), at, 0))
        late = np.append(0, np.cumsum(flights["late"]))
        n, n_late = at + 1 - first, late[at + 1] - late[first]
        # Flights that landed together count together, so only the last of them can raise an alert.
        last = np.append((_starts(place) | _starts(landed))[1:], True)[:len(flights)]
        alerts = np.flatnonzero(last & (n >= min_flights) & (2 * n_late > n))
        alerts = alerts[_starts(place[alerts])]
        names = list(airports)
        if len(alerts):
            yield pd.DataFrame({"airport": [names[i] for i in place[alerts] // 32], "month": key[0], "day": place[alerts] % 32,
                                "raised": landed[alerts], "flights": n[alerts], "late": n_late[alerts]})
        state.update((names, flights[~np.isin(place, place[alerts])].tobytes(), np.append(raised, place[alerts]).astype("i4").tobytes()))
        state.setTimeoutTimestamp(max(closes, state.getCurrentWatermarkMs() + 1))

    found = arrivals.groupBy("month", "part").applyInPandasWithState(
        count, "airport string, month date, day int, raised bigint, flights bigint, late bigint", "airports array<string>, flights binary, raised binary",
        "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("airport", F.date_add("month", F.col("day") - 1).alias("day"), F.timestamp_micros("raised").alias("raised_at"), "flights", "late")


def airport_delay_alerts_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Append alerts to the Parquet table ``out``.  Spark's checkpoint holds the state and the files read, so a restart repeats and loses nothing."""
    writer = airport_delay_alerts(stream).writeStream.format("parquet").outputMode("append").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def raised_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(out)
