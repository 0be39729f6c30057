"""Streaming flight results: on-time rates, taxi means and cancellation counts.

The running state holds sums and counts, never means, so merging versions is
exact and the final means equal the batch jobs' results.  Late rows (dated
months before their file, or files landing a year late) simply update the
state of their own group; nothing is dropped for lateness, because the
state is a plain running sum rather than a watermarked window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linecraft.operators import flights as ops
from linecraft.sources import check_flights, parse_flights, rejects_of
from linecraft.streaming.folding import current, fold_stream, side_output

RATE_STATE = "carrier string, on_time bigint, counted bigint"
MONTH_RATE_STATE = "carrier string, flight_month date, on_time bigint, counted bigint"
TAXI_STATE = "airport string, minutes bigint, movements bigint"
CANCEL_STATE = "cancel_code string, n bigint"
REJECT_SCHEMA = "file_name string, byte_offset bigint, reason string, line string"


def _rate_delta(batch: DataFrame) -> DataFrame:
    flags = ops.on_time_flags(parse_flights(batch))
    return flags.groupBy("carrier").agg(F.sum("on_time").cast("long").alias("on_time"),
                                        F.count(F.lit(1)).alias("counted"))


def _month_delta(batch: DataFrame) -> DataFrame:
    flights = parse_flights(batch).where(F.col("arr_delay").isNotNull() & F.col("flight_month").isNotNull())
    return flights.groupBy("carrier", "flight_month").agg(
        F.sum((F.col("arr_delay") <= ops.ON_TIME_MAX_DELAY).cast("long")).alias("on_time"),
        F.count(F.lit(1)).alias("counted"))


def _taxi_delta(batch: DataFrame) -> DataFrame:
    return (ops.taxi_movements(parse_flights(batch)).groupBy("airport")
            .agg(F.sum("minutes").cast("long").alias("minutes"), F.count(F.lit(1)).alias("movements")))


def _cancel_delta(batch: DataFrame) -> DataFrame:
    """The cancelled flights and rejected lines of a batch, from one pass over its text."""
    return check_flights(batch).where("cancelled = 1 or reason is not null")


def carrier_on_time_rate_stream(stream: DataFrame, state: str, checkpoint: str, **trigger) -> StreamingQuery:
    return fold_stream(stream, state, checkpoint, _rate_delta, ["carrier"], ["on_time", "counted"],
                       RATE_STATE, **trigger)


def carrier_on_time_rates(spark: SparkSession, state: str) -> DataFrame:
    s = current(spark, state, RATE_STATE)
    return s.select("carrier", (F.col("on_time").cast("double") / F.col("counted")).alias("on_time_rate"))


def carrier_month_on_time_stream(stream: DataFrame, state: str, checkpoint: str, **trigger) -> StreamingQuery:
    return fold_stream(stream, state, checkpoint, _month_delta, ["carrier", "flight_month"],
                       ["on_time", "counted"], MONTH_RATE_STATE, **trigger)


def carrier_month_on_time_rates(spark: SparkSession, state: str) -> DataFrame:
    s = current(spark, state, MONTH_RATE_STATE)
    return s.select("carrier", "flight_month", F.col("counted").alias("flights"),
                    (F.col("on_time").cast("double") / F.col("counted")).alias("on_time_rate"))


def airport_taxi_mean_stream(stream: DataFrame, state: str, checkpoint: str, **trigger) -> StreamingQuery:
    return fold_stream(stream, state, checkpoint, _taxi_delta, ["airport"], ["minutes", "movements"],
                       TAXI_STATE, **trigger)


def airport_taxi_means(spark: SparkSession, state: str) -> DataFrame:
    s = current(spark, state, TAXI_STATE)
    return s.select("airport", (F.col("minutes").cast("double") / F.col("movements")).alias("mean_taxi"))


def cancel_reason_counts_stream(stream: DataFrame, state: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running counts per literal code; lines with a non-integer flag go to the ``rejects`` output."""
    return fold_stream(stream, state, checkpoint, ops.cancel_reason_counts, ["cancel_code"], ["n"], CANCEL_STATE,
                       side_outputs={"rejects": rejects_of}, prepare=_cancel_delta, **trigger)


def cancel_reason_counts(spark: SparkSession, state: str) -> DataFrame:
    return current(spark, state, CANCEL_STATE)


def quarantined_lines(spark: SparkSession, state: str) -> DataFrame:
    return side_output(spark, state, "rejects", REJECT_SCHEMA)
