"""Schedule planning, company histories, segment facts and table comparison. All rows are invented."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from contrail.operators.relational import table_differences
from contrail.plans import facts, planning, planning_sql
from contrail.sources.tables import Tables
from tests.oracle import assert_same, bag, data_dir, duck
from tests.tables import UTC, airport, flight, frame, money, ts

VERSIONS = "id long, inn string, status string, employees int, updated_at timestamp"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_planning_matches_reference_sql(spark, name):
    base = data_dir(name)
    con = duck(base)
    assert_same(planning.run_route_load_trend(spark, base), con, planning_sql.ROUTE_LOAD_TREND_SQL)
    assert_same(planning.run_rebooking_options(spark, base), con, planning_sql.REBOOKING_OPTIONS_SQL)


def test_rebooking_takes_free_seats_within_two_days(spark):
    times = {1: ts(1, 10), 2: ts(1, 10), 3: ts(3, 10), 4: ts(3, 10, 1), 5: ts(2, 9)}
    flights = frame(spark, "flights", [flight(i, sd=t, status="Cancelled" if i == 1 else "Scheduled") for i, t in times.items()])
    sold = [("T1", 1, "Economy", money("5.00")), ("T1", 1, "Economy", None), ("T2", 5, "Economy", None)]
    seats = spark.createDataFrame([(i, "Economy", 1) for i in times], "flight_id long, fare_conditions string, seats int")
    got = planning.rebooking_options(flights, frame(spark, "ticket_flights", sold), seats)
    assert [tuple(r)[:4] + (r.free_seats,) for r in got.collect()] == [("T1", 1, "Economy", 3, 1)]


def test_earliest_arrivals_keep_the_transfer_time(spark):
    legs = [
        flight(1, "OOR", "BBB", "Scheduled", sd=ts(13, 1), sa=ts(13, 2)),
        flight(2, "BBB", "CCC", "Scheduled", sd=ts(13, 2, 44), sa=ts(13, 3)),
        flight(3, "BBB", "CCC", "Scheduled", sd=ts(13, 2, 45), sa=ts(13, 4)),
        flight(4, "CCC", "OOR", "Scheduled", sd=ts(13, 6), sa=ts(13, 7)),
        flight(5, "OOR", "DDD", "Cancelled", sd=ts(13, 1), sa=ts(13, 2)),
    ]
    got = planning.earliest_arrivals(frame(spark, "flights", legs))
    got = dict(got.select("airport_code", F.unix_seconds("earliest_arrival")).collect())
    assert got == {"BBB": ts(13, 2).timestamp(), "CCC": ts(13, 4).timestamp()}
    assert planning.earliest_arrivals(frame(spark, "flights", [])).count() == 0


def versions(spark):
    day = lambda n: dt.datetime(2026, 1, n, tzinfo=UTC)
    rows = [
        (3, "A", "open", None, day(2)), (1, "A", "open", 5, day(1)), (2, "A", "open", 5, day(1)),
        (4, "A", "open", 5, day(3)), (5, "B", "shut", 1, day(1)),
    ]
    return spark.createDataFrame(rows, VERSIONS)


def test_facts_and_quarantine_hold_each_segment_once(spark):
    base = data_dir("odd")
    loaded = facts.load_segment_facts(spark, base, "ld.facts", "ld.facts_quarantine")
    loaded = facts.load_segment_facts(spark, base, "ld.facts", "ld.facts_quarantine")
    segments = spark.read.parquet(os.path.join(base, "ticket_flights.parquet"))
    held = loaded.select(*segments.columns).unionByName(spark.table("ld.facts_quarantine").drop("reason"))
    assert bag(held.collect()) == bag(segments.distinct().collect())
    assert {r[0] for r in spark.table("ld.facts_quarantine").select("reason").collect()} <= {"unknown ticket", "unknown flight"}


def test_table_differences(spark):
    rows = lambda *r: spark.createDataFrame(r, "a int, b string")
    source, copy = rows((1, None), (1, None), (2, "x"), (3, "y")), rows((1, None), (2, "X"), (3, "y"))
    assert bag(table_differences(source, copy).collect()) == bag([("missing", 2, "x"), ("extra", 2, "X")])
    assert table_differences(source, source).count() == 0


def test_segment_facts_and_quarantine_share_one_join(spark, scratch_dir):
    made = {
        "ticket_flights": [("T1", 1, "Economy", None)] * 2 + [("T2", 1, "Economy", None), ("T1", 2, "Economy", None)],
        "tickets": [("T1", "B1", "P1", "A", None)],
        "bookings": [("B1", ts(1), money("1.00"))],
        "flights": [flight(1)],
        "airports": [airport("AAA", "Aa")],
        "aircrafts": [("M1", "Model", 100)],
    }
    for name, rows in made.items():
        frame(spark, name, rows).write.parquet(f"{scratch_dir}/{name}.parquet")
    kept, refused, _ = facts.segment_facts(Tables(spark, scratch_dir))
    assert [(r.ticket_no, r.book_date is None, r.departure_city, r.arrival_city, r.model) for r in kept.collect()] == [("T1", False, "Aa", None, "Model")]
    assert sorted((r.ticket_no, r.flight_id, r.reason) for r in refused.collect()) == [("T1", 2, "unknown flight"), ("T2", 1, "unknown ticket")]
    assert not [f for df in (kept, refused) for f in df.inputFiles() if "ticket_flights.parquet" in f]
