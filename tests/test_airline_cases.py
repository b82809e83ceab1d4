"""Edge cases of the airline questions on small invented tables."""

from decimal import Decimal

from contrail.plans import airline as A
from tests.tables import airport, flight, frame, money, ts


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def tickets_of(spark, items):
    return frame(spark, "tickets", items)


def test_above_average_counts_ticketless_bookings(spark):
    bookings = frame(spark, "bookings", [(b, ts(1), money("1.00")) for b in ["B1", "B2", "B3", "B4"]])
    tickets = tickets_of(
        spark,
        [("T1", "B1", "P1", "A", None), ("T2", "B1", "P2", "B", None), ("T3", "B2", "P3", "C", None)],
    )
    # Mean is 3 / 4 = 0.75, so both booked bookings are above it.
    assert rows(A.above_average_bookings(tickets, bookings)) == [(2,)]


def test_above_average_job_reads_its_tables(spark, scratch_dir):
    frame(spark, "bookings", [(b, ts(1), money("1.00")) for b in ["B1", "B2"]]).write.parquet(f"{scratch_dir}/bookings.parquet")
    tickets_of(spark, [("T1", "B1", "P1", "A", None), ("T2", "B1", "P2", "B", None), ("T3", "B2", "P3", "C", None)]).write.parquet(
        f"{scratch_dir}/tickets.parquet"
    )
    assert rows(A.run_above_average_bookings(spark, scratch_dir)) == [(1,)]


def test_above_average_job_without_tickets(spark, scratch_dir):
    frame(spark, "bookings", [("B1", ts(1), money("1.00"))]).write.parquet(f"{scratch_dir}/bookings.parquet")
    tickets_of(spark, []).write.parquet(f"{scratch_dir}/tickets.parquet")
    assert rows(A.run_above_average_bookings(spark, scratch_dir)) == [(0,)]


def test_repeated_parties_ignore_order(spark):
    t = tickets_of(
        spark,
        [
            ("T1", "B1", "a", "x", None), ("T2", "B1", "b", "x", None),
            ("T3", "B2", "b", "x", None), ("T4", "B2", "a", "x", None),
            ("T5", "B3", "a", "x", None), ("T6", "B3", "b", "x", None),
            ("T7", "B4", "c", "x", None), ("T8", "B4", "d", "x", None),
        ],
    )
    assert rows(A.repeated_parties(t)) == [(1,)]


def test_party_line_skips_null_contact(spark):
    t = tickets_of(
        spark,
        [("T1", "B1", "P1", "ANNA  LEE ", None), ("T2", "B1", "P2", "B", "{}"), ("T3", "B1", "P3", "C", "x")],
    )
    lines = {r["ticket_no"]: r["line"] for r in A.party_members(t).collect()}
    assert lines["T1"] == "B1|P1|ANNA  LEE "
    assert lines["T2"] == "B1|P2|B|{}"


def test_empty_tables(spark):
    t = tickets_of(spark, [])
    tf = frame(spark, "ticket_flights", [])
    f = frame(spark, "flights", [])
    ap = frame(spark, "airports", [])
    ac = frame(spark, "aircrafts", [])
    b = frame(spark, "bookings", [])
    assert rows(A.largest_booking(t)) == [(None,)]
    assert rows(A.net_overrun_minutes(f)) == [(None,)]
    assert rows(A.above_average_bookings(t, b)) == [(0,)]
    assert rows(A.repeated_parties(t)) == [(0,)]
    assert rows(A.daily_departures(f, ap)) == [(0, 0)]
    for df in [
        A.max_segments_booking(t, tf), A.lowest_spenders(t, tf, f), A.longest_flyers(t, tf, f),
        A.least_connected_cities(f, ap), A.unlinked_city_pairs(f, ap), A.most_flown_model(f, ac),
        A.top_revenue_flight(f, tf), A.quietest_day(f), A.long_haul_cities(f, ap),
    ]:
        assert df.count() == 0


def test_lowest_spenders_ties_and_split_contacts(spark):
    t = tickets_of(
        spark,
        [("T1", "B1", "X", "XN", "c1"), ("T2", "B2", "X", "XN", "c2"), ("T3", "B3", "Y", "YN", None)],
    )
    f = frame(spark, "flights", [flight(1), flight(2)])
    tf = frame(
        spark,
        "ticket_flights",
        [("T1", 1, "Economy", money("10.00")), ("T2", 2, "Economy", money("10.00")), ("T3", 1, "Economy", money("30.00"))],
    )
    # X spends 20 in total but 10 under each contact; Y spends 30: nobody's group equals 20.
    assert A.lowest_spenders(t, tf, f).count() == 0
    tf2 = frame(spark, "ticket_flights", [("T1", 1, "Economy", money("3400.00")), ("T3", 2, "Economy", money("3400.00"))])
    got = rows(A.lowest_spenders(t, tf2, f))
    assert got == [("X", "XN", "c1", Decimal("3400.00"), "X|XN|c1|3400.00"), ("Y", "YN", None, Decimal("3400.00"), "Y|YN|3400.00")]


def test_longest_flyers_unbounded_hours(spark):
    t = tickets_of(spark, [("T1", "B1", "P1", "N", None)])
    f = frame(spark, "flights", [flight(1, ad=ts(1, 0), aa=ts(6, 3, 4, 5))])
    tf = frame(spark, "ticket_flights", [("T1", 1, "Economy", money("1.00"))])
    got = A.longest_flyers(t, tf, f).collect()
    assert got[0]["total_seconds"] == 443045
    assert got[0]["line"] == "P1|N|123:04:05"


def test_city_without_flights(spark):
    ap = frame(spark, "airports", [airport("AAA", "Alpha"), airport("BBB", "Beta"), airport("CCC", "Gamma")])
    f = frame(spark, "flights", [flight(1, status="Cancelled")])
    assert rows(A.least_connected_cities(f, ap)) == [("Alpha", 1), ("Beta", 1)]
    assert rows(A.unlinked_city_pairs(f, ap)) == [("Alpha", "Gamma", "Alpha|Gamma"), ("Beta", "Gamma", "Beta|Gamma")]
    assert rows(A.cities_without_direct_link(f, ap, "Alpha")) == [("Gamma",)]
    assert A.cities_without_direct_link(f, ap, "Nowhere").count() == 0


def test_unlinked_pairs_use_byte_order(spark):
    ap = frame(spark, "airports", [airport("AAA", "alpha"), airport("BBB", "Beta"), airport("CCC", "Élan")])
    f = frame(spark, "flights", [])
    assert rows(A.unlinked_city_pairs(f, ap)) == [
        ("Beta", "alpha", "Beta|alpha"), ("Beta", "Élan", "Beta|Élan"), ("alpha", "Élan", "alpha|Élan"),
    ]


def test_model_questions_differ(spark):
    ac = frame(spark, "aircrafts", [("X1", "X", 100), ("Y1", "Y", 100)])
    f = frame(spark, "flights", [flight(1, code="X1"), flight(2, code="X1"), flight(3, code="Y1")])
    tf = frame(
        spark,
        "ticket_flights",
        [("T1", 1, "E", None), ("T2", 2, "E", None), ("T3", 3, "E", None), ("T4", 3, "E", None), ("T5", 3, "E", None)],
    )
    assert rows(A.most_flown_model(f, ac)) == [("X", 2)]
    assert rows(A.most_passengers_model(tf, f, ac)) == [("Y", 3)]
    tie = frame(spark, "flights", [flight(1, code="Y1"), flight(2, code="X1")])
    assert rows(A.most_flown_model(tie, ac)) == [("X", 1)]


def test_net_overrun_truncates_toward_zero(spark):
    f = frame(
        spark,
        "flights",
        [
            flight(1, sd=ts(1, 10), sa=ts(1, 11), ad=ts(1, 10), aa=ts(1, 11, 0, 30)),
            flight(2, sd=ts(1, 10), sa=ts(1, 11), ad=ts(1, 10), aa=ts(1, 10, 58, 0)),
        ],
    )
    assert rows(A.net_overrun_minutes(f)) == [(-1,)]


def test_destinations_day_is_half_open(spark):
    ap = frame(spark, "airports", [airport("AAA", "Rielven"), airport("BBB", "Beta"), airport("CCC", "Gamma")])
    f = frame(
        spark,
        "flights",
        [
            flight(1, arr="BBB", ad=ts(13, 0), aa=ts(13, 2)),
            flight(2, arr="CCC", ad=ts(14, 0), aa=ts(14, 2)),
        ],
    )
    assert rows(A.destinations_on_day(f, ap)) == [("Beta",)]


def test_daily_departures_truncate(spark):
    ap = frame(spark, "airports", [airport("AAA", "Rielven")])
    f = frame(spark, "flights", [flight(i, status="Departed", ad=ts(2, 8)) for i in range(59)])
    assert rows(A.daily_departures(f, ap)) == [(59, 1)]


def test_long_haul_mean_counts_null_durations(spark):
    ap = frame(spark, "airports", [airport("AAA", "Alpha"), airport("BBB", "Beta")])
    five_hours = flight(1, ad=ts(1, 0), aa=ts(1, 5))
    no_arrival = (2, "F2", ts(1, 0), ts(1, 5), "AAA", "BBB", "Arrived", "M1", ts(1, 0), None)
    f = frame(spark, "flights", [five_hours, no_arrival])
    assert A.long_haul_cities(f, ap).count() == 0
    assert rows(A.long_haul_cities(f, ap, threshold=8000)) == [("Alpha", 9000.0)]


def test_quietest_day_ignores_null_status(spark):
    f = frame(
        spark,
        "flights",
        [
            flight(1, status="Departed", ad=ts(2, 8)),
            flight(2, status="Departed", ad=ts(2, 9)),
            flight(3, status=None, ad=ts(3, 8)),
            flight(4, status="Arrived", ad=ts(4, 8)),
        ],
    )
    assert [tuple(r) for r in A.quietest_day(f).collect()][0][1] == 1
    assert str(A.quietest_day(f).collect()[0]["day"]) == "2026-03-04"
