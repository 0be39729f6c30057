"""Flight analytics over the typed flight table of ``linecraft.sources.flights``.

All aggregations here are algebraic (count, sum, mean), so Spark combines
them map-side before the shuffle: a carrier holding a third of all rows costs
one partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.operators.ranking import arg_max, extremes

ON_TIME_MAX_DELAY = 5  # minutes late that still count as on time (inclusive)


def on_time_flags(flights: DataFrame, max_delay: int = ON_TIME_MAX_DELAY) -> DataFrame:
    """``(file_name, byte_offset, carrier, on_time)`` for flights with a known arrival delay.

    on_time is 1 when ``arr_delay <= max_delay`` (early arrivals included).
    Cancellation is not looked at.
    """
    return (flights.where(F.col("arr_delay").isNotNull())
            .select("file_name", "byte_offset", "carrier",
                    (F.col("arr_delay") <= max_delay).cast("int").alias("on_time")))


def carrier_on_time_rate(flights: DataFrame, max_delay: int = ON_TIME_MAX_DELAY) -> DataFrame:
    """``(carrier, on_time_rate)``: on-time flights over flights with a known delay."""
    return (on_time_flags(flights, max_delay).groupBy("carrier")
            .agg(F.avg("on_time").alias("on_time_rate")))


def carrier_month_on_time_rate(flights: DataFrame, max_delay: int = ON_TIME_MAX_DELAY) -> DataFrame:
    """``(carrier, flight_month, flights, on_time_rate)`` by the flight's own month.

    Rows landing late (in a later file) still count toward their own month.
    """
    counted = flights.where(F.col("arr_delay").isNotNull() & F.col("flight_month").isNotNull())
    return (counted.groupBy("carrier", "flight_month")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg((F.col("arr_delay") <= max_delay).cast("int")).alias("on_time_rate")))


def carrier_on_time_extremes(rates: DataFrame, k: int = 3) -> DataFrame:
    """``(side, rank, carrier, on_time_rate)``: k highest, then k lowest rates."""
    return extremes(rates, "on_time_rate", "carrier", k, ("highest", "lowest"))


def taxi_movements(flights: DataFrame) -> DataFrame:
    """``(file_name, byte_offset, direction, airport, minutes)``: a flight unpivoted.

    Taxi-in is charged to the destination and taxi-out to the origin, each only
    when positive.  A flight with an unknown taxi-in gives no movement at all,
    not even its taxi-out; an unknown taxi-out drops only its own movement.
    """
    moves = (flights.where(F.col("taxi_in").isNotNull())
             .select("file_name", "byte_offset",
                     F.inline(F.array(
                         F.struct(F.lit("in").alias("direction"), F.col("dest").alias("airport"),
                                  F.col("taxi_in").alias("minutes")),
                         F.struct(F.lit("out").alias("direction"), F.col("origin").alias("airport"),
                                  F.col("taxi_out").alias("minutes"))))))
    return moves.where(F.col("minutes") > 0)


def airport_taxi_mean(flights: DataFrame) -> DataFrame:
    """``(airport, mean_taxi)``: one pooled mean over taxi-in and taxi-out movements."""
    return (taxi_movements(flights).groupBy("airport")
            .agg(F.avg("minutes").alias("mean_taxi")))


def airport_direction_taxi_mean(flights: DataFrame) -> DataFrame:
    """``(airport, direction, movements, mean_taxi)``: taxi-in and taxi-out kept apart."""
    return (taxi_movements(flights).groupBy("airport", "direction")
            .agg(F.count(F.lit(1)).alias("movements"), F.avg("minutes").alias("mean_taxi")))


def airport_taxi_percentiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(airport, movements, p50, p90)``: approximate pooled taxi-time percentiles.

    ``percentile_approx`` keeps a mergeable quantile sketch per airport, so a
    busy airport never gathers its movements in one place; with the default
    accuracy the rank error is at most movements / 10000.
    """
    return (taxi_movements(flights).groupBy("airport")
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_p"))
            .select("airport", "movements",
                    F.col("_p")[0].cast("int").alias("p50"), F.col("_p")[1].cast("int").alias("p90")))


def airport_taxi_extremes(means: DataFrame, k: int = 3) -> DataFrame:
    """``(side, rank, airport, mean_taxi)``: k longest, then k shortest means."""
    return extremes(means, "mean_taxi", "airport", k, ("longest", "shortest"))


def cancelled_flights(flights: DataFrame, strict: bool = False) -> DataFrame:
    """``(file_name, byte_offset, cancel_code)`` of flights flagged exactly 1.

    A flag that is not an integer is null here and gives no row; such lines
    are listed by ``flight_row_rejects``.  With ``strict`` the job fails on
    the first such line instead.
    """
    flag = F.col("cancelled")
    if strict:
        bad = F.concat(F.lit("cancelled flag is not an integer in "), F.col("file_name"), F.lit(" at "),
                       F.col("byte_offset").cast("string"))
        flag = F.coalesce(flag, F.raise_error(bad).cast("int"))
    return (flights.where(flag == 1)
            .select("file_name", "byte_offset", "cancel_code"))


def cancel_reason_counts(flights: DataFrame) -> DataFrame:
    """``(cancel_code, n)``: cancellations per literal code ('NA', '' and 'b' included)."""
    return (cancelled_flights(flights).groupBy("cancel_code")
            .agg(F.count(F.lit(1)).alias("n")))


def cancel_reason_counts_by_carrier(flights: DataFrame) -> DataFrame:
    """``(carrier, cancel_code, n)``: cancellations per carrier and literal code."""
    return (flights.where(F.col("cancelled") == 1)
            .groupBy("carrier", "cancel_code").agg(F.count(F.lit(1)).alias("n")))


def top_cancel_reason(counts: DataFrame) -> DataFrame:
    """``(cancel_code, n)``: the most common code; ties go to the smallest code."""
    return arg_max(counts, "n", "cancel_code").select("cancel_code", "n")


def route_on_time_rate(flights: DataFrame, max_delay: int = ON_TIME_MAX_DELAY) -> DataFrame:
    """``(origin, dest, flights, on_time_rate)`` per route, over flights with a known delay."""
    counted = flights.where(F.col("arr_delay").isNotNull())
    return (counted.groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg((F.col("arr_delay") <= max_delay).cast("int")).alias("on_time_rate")))


CAUSES = ("d_carrier", "d_weather", "d_nas", "d_security", "d_late_aircraft")


def carrier_delay_cause_minutes(causes: DataFrame) -> DataFrame:
    """``(carrier, flights, d_carrier, ..., d_late_aircraft)``: delay minutes by cause per carrier.

    Counts the flights that report at least one cause and sums each cause's
    minutes (missing values ignored); carriers with no such flight have no row.
    """
    reported = causes.where(F.coalesce(*[F.col(c) for c in CAUSES]).isNotNull())
    return (reported.groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("flights"), *[F.sum(c).cast("long").alias(c) for c in CAUSES]))
