"""Cancellation risk: learn from past flights which ones get cancelled, score future ones.

Only what is known when a flight is scheduled is used: the departure airport, the aircraft
type and the UTC hour and weekday of scheduled departure, the drivers along which
cancellation rates differ. Finer keys (route number, arrival airport) overfit the sparse
cancellations and lowered ranking quality on later months.
Training and scoring are Spark ML stages, so both run distributed over the flights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import utc_day_start, whole_seconds
from contrail.plans.common import ARRIVED, CANCELLED
from contrail.sources.tables import Tables

DEFAULT_CUTOFF = dt.date(2026, 5, 1)
CATEGORICAL = ["departure_airport", "aircraft_code", "hour", "weekday"]


def cancellation_features(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Scheduling-time features of each flight."""
    secs = whole_seconds("scheduled_departure")
    return (
        flights.withColumn("hour", F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("string"))
        # 1970-01-01 was a Thursday; weekday 0 is Monday.
        .withColumn("weekday", F.pmod(F.floor(secs / 86400) + 3, F.lit(7)).cast("string"))
    )


def cancellation_pipeline(reg_param: float = 0.05) -> Pipeline:
    """Index and one-hot encode the categorical features, then logistic regression."""
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=vec, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    )


def cancellation_model(
    flights: DataFrame, airports: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """``(flight_id, p_cancel)`` for flights scheduled on or after ``cutoff``.

    Trained on arrived (0) and cancelled (1) flights scheduled before ``cutoff``; the
    scored flights' status and actual times are never read.
    """
    if isinstance(cutoff, str):
        cutoff = dt.date.fromisoformat(cutoff)
    feats = cancellation_features(flights, airports)
    start = utc_day_start(cutoff)
    past = feats.filter(
        (F.col("scheduled_departure") < start) & F.col("status").isin(ARRIVED, CANCELLED)
    ).withColumn("label", (F.col("status") == CANCELLED).cast("double"))
    future = feats.filter(F.col("scheduled_departure") >= start).drop("status", "actual_departure", "actual_arrival")
    model = cancellation_pipeline().fit(past)
    scored = model.transform(future)
    return scored.select("flight_id", vector_to_array("probability")[1].alias("p_cancel"))


def run_cancellation_model(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cancellation_model(t.flights, t.airports)
