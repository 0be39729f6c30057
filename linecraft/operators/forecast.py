"""Forecast of on-time arrival from what is known before departure."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.operators.flights import ON_TIME_MAX_DELAY
from linecraft.session import fresh_folder, shared_root

KNOWN = ["month", "weekday", "departure", "carrier", "duration", "origin", "dest"]
#: Every weight is held towards zero as if by this much evidence, so rare values forecast little.
SMOOTHING = 20.0


def late_arrival_forecast(plans: DataFrame, last_learned_day: int = 21, max_delay: int = ON_TIME_MAX_DELAY) -> DataFrame:
    """``(file_name, byte_offset, on_time, p_on_time)`` for flights after ``last_learned_day`` of their month.

    A logistic regression learns from the flights up to that day.  Fields are hashed into a fixed number
    of weights, so new carriers and airports need no list and still get a forecast from
    the other fields.  Without flights to learn from, every forecast is one half.
    """
    rows = plans.where(F.col("day").between(1, 31)).withColumn("on_time", (F.col("arr_delay") <= max_delay).cast("int"))
    learned, asked = rows.where(F.col("day") <= last_learned_day), rows.where(F.col("day") > last_learned_day)
    # Equal plans weigh by their number, which keeps the table that every pass reads small.
    known = learned.groupBy(*KNOWN, "on_time").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    hasher = FeatureHasher(inputCols=KNOWN, categoricalCols=KNOWN, outputCol="features", numFeatures=1 << 14)
    known = hasher.transform(known).select("features", "on_time", "weight").persist()
    try:
        flights = known.agg(F.sum("weight")).first()[0]
        if not flights:
            return asked.select("file_name", "byte_offset", "on_time", F.lit(0.5).alias("p_on_time"))
        model = LogisticRegression(labelCol="on_time", weightCol="weight", regParam=SMOOTHING / flights, standardization=False, maxIter=30).fit(known)
        # A fitted model carries its training summary, which tasks cannot load; a saved one does not.
        saved = fresh_folder(shared_root(plans.sparkSession), "forecast-model")
        model.save(saved)
    finally:
        known.unpersist()
    scored = LogisticRegressionModel.load(saved).transform(hasher.transform(asked))
    return scored.select("file_name", "byte_offset", "on_time", vector_to_array("probability")[1].alias("p_on_time"))
