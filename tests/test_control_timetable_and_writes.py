"""Control chains, clashing bookings, aircraft needs, table replacement and even JDBC ranges on made-up rows."""

import json
import random

import pytest
from pyspark.sql import functions as F

from contrail.operators.graph import reachable_pairs
from contrail.plans import companies, timetable
from contrail.sources.sinks import overwrite_partitioned, overwrite_table
from tests.tables import flight, frame, ts

DERBY = {"url": "jdbc:derby:memory:contrail_ranges;create=true", "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _reachable(edges):
    out = {}
    for start in {a for a, b in edges if a}:
        level, near = 0, {start}
        while near:
            level += 1
            near = {b for a, b in edges if a in near and b and b != start and (start, b) not in out}
            out |= {(start, b): level for b in near}
    return out


@pytest.mark.parametrize("seed,n", [(1, 12), (2, 25), (3, 40)])
def test_reachable_pairs_match_brute_force(spark, seed, n):
    rng = random.Random(seed)
    nodes = [f"n{i}" for i in range(20)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(n)]
    edges += edges[:3] + [("n1", "n1"), (None, "n2"), ("n2", None)] + [(f"c{i}", f"c{(i + 1) % 6}") for i in range(6)]
    got = reachable_pairs(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert len(got) == len({(r.src, r.dst) for r in got})
    assert {(r.src, r.dst): r.hops for r in got} == _reachable(edges)


def test_only_majorities_pass_control_on(spark):
    def body(inn, *shares):
        return json.dumps([{"inn": inn, "affiliates": [{"inn": i, "share": s} for i, s in shares]}])

    bodies = {"a": body("a", ("b", 50.5), ("c", 50), ("a", 100)), "b": body("b", ("d", 100), (None, 90), ("e", None)), "d": body("d", ("a", 51))}
    rows = [(i, "links", inn, ts(1), 200, text) for i, (inn, text) in enumerate(bodies.items())]
    rows.append((9, "links", "a", ts(2), 500, body("a", ("c", 100))))
    responses = spark.createDataFrame(rows, "request_id long, endpoint string, inn string, requested_at timestamp, http_status int, body string")
    got = {tuple(r) for r in companies.company_control_chains(responses).collect()}
    assert got == {("a", "b", 1), ("a", "d", 2), ("b", "d", 1), ("b", "a", 2), ("d", "a", 1), ("d", "b", 2)}


def test_segments_clash_when_flights_overlap(spark):
    flights = [
        flight(1, sd=ts(1, 10), sa=ts(1, 12)),
        flight(2, sd=ts(1, 12), sa=ts(1, 14)),
        flight(3, sd=ts(1, 5), sa=ts(2, 13)),
        flight(4, sd=ts(1, 10), sa=ts(1, 12), status="Cancelled"),
        flight(5, sd=ts(1, 10), sa=ts(1, 12), status=None),
    ]
    tickets = [("t1", "b1", "p", "P", None), ("t2", "b2", "p", "P", None), ("t3", "b3", "q", "Q", None)]
    segments = [("t1", 1), ("t1", 1), ("t1", 2), ("t2", 1), ("t2", 3), ("t2", 4), ("t2", 5), ("t3", 1), ("gone", 3)]
    got = timetable.impossible_bookings(
        frame(spark, "tickets", tickets),
        frame(spark, "ticket_flights", [(t, f, "Economy", None) for t, f in segments]),
        frame(spark, "flights", flights),
    )
    want = {("p", "t1", 1, "t2", 1), ("p", "t1", 1, "t2", 3), ("p", "t1", 2, "t2", 3), ("p", "t2", 1, "t2", 3)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_aircraft_are_ready_after_their_turnaround(spark):
    flights = [
        flight(1, "AAA", "BBB", sd=ts(1, 10), sa=ts(1, 12)),
        flight(2, "BBB", "AAA", sd=ts(1, 12, 45), sa=ts(1, 23, 50)),
        flight(3, "AAA", "BBB", sd=ts(2, 0, 35), sa=ts(2, 2)),
        flight(4, "BBB", "AAA", sd=ts(2, 2, 44), sa=ts(2, 5)),
    ]
    needs = lambda minutes: {tuple(r)[1:] for r in timetable.fleet_requirements(frame(spark, "flights", flights), minutes).collect()}
    assert needs(45) == {("AAA", 2, 2, 1), ("BBB", 2, 2, 1)}
    assert needs(44) == {("AAA", 2, 2, 1), ("BBB", 2, 2, 0)}
    assert needs(46) == {("AAA", 2, 2, 2), ("BBB", 2, 2, 1)}


@pytest.mark.parametrize("write", [overwrite_table, lambda df, table: overwrite_partitioned(df, table, "day")], ids=["plain", "partitioned"])
def test_a_failed_write_leaves_the_old_table(spark, write):
    table = "safe_writes.rows"
    rows = spark.range(10).withColumn("day", F.col("id") % 2)
    write(rows, table)
    failing = rows.withColumn("id", F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error("made to fail").cast("long")))
    with pytest.raises(Exception, match="made to fail"):
        write(failing, table)
    assert sorted(map(tuple, spark.table(table).collect())) == [(i, i % 2) for i in range(10)]
    assert [t.name for t in spark.catalog.listTables("safe_writes")] == ["rows"]
    write(spark.table(table).filter("id < 4"), table)
    assert sorted(map(tuple, spark.table(table).collect())) == [(i, i % 2) for i in range(4)]
