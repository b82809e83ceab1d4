"""City graph jobs against breadth-first search in Python, and sketches against exact values."""

from collections import deque

import pytest

from contrail.plans import network as N
from contrail.plans import operations as O
from contrail.plans import operations_sql as OS
from contrail.plans.airline import city_links
from tests.oracle import data_dir, duck


def _graph(spark, base):
    f = spark.read.parquet(f"{base}/flights.parquet")
    ap = spark.read.parquet(f"{base}/airports.parquet")
    adj = {r["city"]: set() for r in ap.select("city").distinct().collect()}
    for r in city_links(f, ap).collect():
        if r["city"] != r["other"]:
            adj[r["city"]].add(r["other"])
    return f, ap, adj


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_components_and_hops(spark, name):
    f, ap, adj = _graph(spark, data_dir(name))
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, todo = {start}, deque([start])
        while todo:
            for n in adj[todo.popleft()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        for n in seen:
            comp[n] = min(seen)
    assert {r["city"]: r["component"] for r in N.city_components(f, ap).collect()} == comp
    origin = "Rielven"
    dist, todo = {origin: 0}, deque([origin])
    while todo:
        c = todo.popleft()
        for n in adj[c]:
            if n not in dist:
                dist[n] = dist[c] + 1
                todo.append(n)
    assert {r["city"]: r["hops"] for r in N.city_hop_distances(f, ap, origin).collect()} == dist
    assert N.city_hop_distances(f, ap, "Nowhere").count() == 0


def test_distinct_passenger_estimates(spark):
    base = data_dir("sf0.01")
    exact = {(a, b): n for a, b, n in duck(base).execute(OS.EXACT_DISTINCT_PASSENGERS_BY_ROUTE_SQL).fetchall()}
    got = {(r[0], r[1]): r[2] for r in O.run_approx_distinct_passengers_by_route(spark, base).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantile_estimates(spark):
    base = data_dir("sf0.01")
    con = duck(base)
    exact = {r[0]: r[1:] for r in con.execute(OS.EXACT_DELAY_QUANTILES_SQL).fetchall()}
    for r in O.run_approx_delay_quantiles(spark, base).collect():
        n, p50, p90 = exact[r["departure_airport"]]
        assert r["flights"] == n
        for est, ex in ((r["p50_delay"], p50), (r["p90_delay"], p90)):
            assert abs(est - ex) <= max(0.05 * abs(ex), 60)
    exact = {str(r[0]): r[1:] for r in con.execute(OS.EXACT_BOOKING_AMOUNT_QUANTILES_SQL).fetchall()}
    for r in O.run_approx_booking_amount_quantiles(spark, base).collect():
        n, p50, p99 = exact[str(r["month"])]
        assert r["bookings"] == n
        for est, ex in ((r["p50_amount"], p50), (r["p99_amount"], p99)):
            assert abs(est - ex) <= 0.02 * abs(ex)
