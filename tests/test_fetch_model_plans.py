"""HTTP fetch over file URLs, cancellation model quality, and the shape of the query plans."""

import json
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from contrail.plans import airline as A
from contrail.plans import model as M
from contrail.sources.http import fetch_responses, request_table
from tests.oracle import data_dir


def test_fetch_lands_bodies_and_failures(spark, scratch_dir):
    # Invented response bodies served from files for the test.
    os.makedirs(f"{scratch_dir}/registry")
    with open(f"{scratch_dir}/registry/0000000001.json", "w", encoding="utf-8") as fh:
        json.dump([{"inn": "0000000001", "ogrn": "1", "href": "h"}], fh)
    inns = spark.createDataFrame([("0000000001",), ("0000000002",)], "inn string")
    reqs = request_table(inns, ["registry"], f"file://{scratch_dir}/{{endpoint}}/{{inn}}.json")
    got = {r["inn"]: r for r in fetch_responses(reqs, retries=2, backoff=0.0).collect()}
    assert got["0000000001"]["http_status"] == 200 and json.loads(got["0000000001"]["body"])[0]["ogrn"] == "1"
    missing = got["0000000002"]
    assert missing["body"] is None and missing["attempts"] == 3 and missing["error"]
    # A made-up key is added inside the task only; stored URLs and errors never carry it.
    keyed = fetch_responses(reqs, secret={"key": "made-up"}, retries=0).collect()
    assert all("made-up" not in (r["url"] + (r["error"] or "")) for r in keyed)


def test_cancellation_model_ranks_cancellations(spark):
    base = data_dir("sf0.1")
    flights = spark.read.parquet(f"{base}/flights.parquet")
    scored = M.cancellation_model(flights, spark.read.parquet(f"{base}/airports.parquet"))
    future = flights.filter(F.col("scheduled_departure") >= F.lit("2026-05-01 00:00:00").cast("timestamp"))
    assert scored.count() == future.count()
    labelled = scored.join(flights.select("flight_id", "status"), "flight_id").filter(
        F.col("status").isin("Arrived", "Cancelled")
    ).withColumn("label", (F.col("status") == "Cancelled").cast("double"))
    assert labelled.filter("label = 1").count() >= 50
    assert scored.filter((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label").evaluate(labelled)
    assert auc >= 0.65


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [A.run_lowest_spenders, A.run_longest_flyers, A.run_unlinked_city_pairs, A.run_long_haul_cities],
)
def test_airline_plans_stay_on_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(A.run_destinations_on_day(spark, data_dir("sf0.001")))
    assert "EqualTo(status,Arrived)" in plan
    assert "GreaterThanOrEqual(actu" in plan
    assert "ReadSchema: struct<departure_airport:string,arrival_airport:string,status:string,actual_departure:timestamp>" in plan
