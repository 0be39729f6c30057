"""On-time rates of carriers as if all flew from and to the same airports at the same hours."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.operators.flights import ON_TIME_MAX_DELAY
from linecraft.session import stored

FACTORS = ["carrier", "origin", "dest", "hour"]


def carrier_on_time_adjusted(flights: DataFrame, max_delay: int = ON_TIME_MAX_DELAY) -> DataFrame:
    """``(carrier, flights, on_time_rate, adjusted_rate)`` from flights with an ``arr_delay`` and an ``hour``.

    A flight's chance to be on time is modelled as a base plus one effect each for its carrier, origin, destination and hour.  They minimise
    the squared errors plus the squares of all effects, so rare airports have small ones.  A carrier's adjusted rate is the mean
    chance of all flights had this carrier flown them; it may leave 0 to 1.

    Flights that agree in all four fields weigh as one row, so the regression reads a table that grows with routes and hours, not with flights.
    """
    known = flights.where("arr_delay is not null and hour is not null")
    cells = stored(known.groupBy(*FACTORS).agg(F.count("*").alias("flights"), F.sum((F.col("arr_delay") <= max_delay).cast("long")).alias("on_time"))
                   .withColumn("rate", F.col("on_time") / F.col("flights")), "flight-cells")
    carriers = cells.groupBy("carrier").agg(F.sum("flights").alias("flights"), (F.sum("on_time") / F.sum("flights")).alias("on_time_rate"))
    total, mean, square = cells.agg(F.sum("flights"), F.sum("on_time") / F.sum("flights"), F.sum(F.col("rate") ** 2 * F.col("flights")) / F.sum("flights")).first()
    if not total:
        return carriers.withColumn("adjusted_rate", F.col("on_time_rate"))
    numbers, slots = [f"{name}_number" for name in FACTORS], [f"{name}_slots" for name in FACTORS]
    # The regression divides its penalty by the flights and by the rates' standard deviation.
    spread = max(square - mean ** 2, 0.0) ** 0.5
    # Labels must not be empty, codes may be.
    labelled = cells.select("rate", "flights", *[F.concat(F.lit("="), F.col(name).cast("string")).alias(name) for name in FACTORS])
    fitted = Pipeline(stages=[
        StringIndexer(inputCols=FACTORS, outputCols=numbers, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=slots, dropLast=False),
        VectorAssembler(inputCols=slots, outputCol="features"),
        LinearRegression(labelCol="rate", weightCol="flights", regParam=spread / total, standardization=False, tol=1e-12, maxIter=1000),
    ]).fit(labelled)
    names = fitted.stages[0].labelsArray[0]
    effects = cells.sparkSession.createDataFrame([(name[1:], float(effect)) for name, effect in zip(names, fitted.stages[-1].coefficients.toArray())], "carrier string, effect double")
    usual = carriers.join(effects, "carrier").agg(F.sum(F.col("effect") * F.col("flights")) / total).first()[0]
    return carriers.join(F.broadcast(effects), "carrier").select("carrier", "flights", "on_time_rate", (F.col("effect") + (mean - usual)).alias("adjusted_rate"))
