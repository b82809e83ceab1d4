"""Joins with a hot key give what a plain join gives, with adaptive execution and without it."""

import pytest
from pyspark.sql import functions as F

from contrail.operators.skew import skewed_join, spread_join
from contrail.plans import airline, operations
from contrail.plans.common import segments_with_flights
from contrail.session import settings
from tests.tables import flight, frame, money


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_joins_like_any_other(spark, adaptive, how):
    key = F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 50 == 0, None).otherwise(F.col("id") % 90)
    big = spark.range(3000).withColumn("k", key)
    small = spark.createDataFrame([(7, "a"), (7, "b"), (9, "c"), (None, "d")], "k long, v string")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        joined = skewed_join(big, small, "k", how)
        want = sorted(map(repr, big.join(small, "k", how).collect()))
        assert sorted(map(repr, joined.select(big.join(small, "k", how).columns).collect())) == want
        scans = joined._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 3000")
        assert scans == 1 or adaptive == "false"
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_gives_what_a_plain_join_gives(spark, how):
    key = F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 50 == 0, None).otherwise(F.col("id"))
    big = spark.range(3000).withColumn("k", key)
    small = spark.createDataFrame([(7, "a"), (7, "b"), (9, "c"), (None, "d")], "k long, v string")
    plain = big.join(small, "k", how)
    joined = spread_join(big, small, "k", how)
    assert sorted(map(repr, joined.select(plain.columns).collect())) == sorted(map(repr, plain.collect()))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_segments_of_one_flight_meet_it_in_several_tasks(spark, how):
    segments = spark.range(2000).select("id", F.lit(1).cast("long").alias("flight_id"))
    flights = spark.createDataFrame([(1, "Arrived"), (2, "Arrived")], "flight_id long, status string")
    joined = segments_with_flights(segments, flights, how)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(counts) == 2000 and max(counts) < 1500


@pytest.mark.parametrize(
    "job", [airline.ticket_totals, airline.lowest_spenders, airline.longest_flyers, operations.passenger_totals]
)
def test_segments_are_dealt_out_by_ticket_before_their_sums(spark, job):
    tickets = frame(spark, "tickets", [("T1", "B1", "P1", "A", None)])
    segments = frame(spark, "ticket_flights", [("T1", 1, "Economy", money("5.00"))])
    with settings(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = job(tickets, segments, frame(spark, "flights", [flight(1)]))._jdf.queryExecution().executedPlan().toString()
    nodes = plan.splitlines()
    sums = [i for i, node in enumerate(nodes) if "Aggregate(keys=[ticket_no" in node and "partial_" in node]
    below = [next(node for node in nodes[i + 1 :] if "Join" in node or "Exchange" in node) for i in sums]
    assert below and all("Exchange hashpartitioning(ticket_no" in node for node in below)
