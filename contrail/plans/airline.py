"""The 21 airline questions about bookings, passengers, flights and the route network.

Each question is a function from input DataFrames to a small typed DataFrame. The ``run_*``
functions read the Parquet tables of a folder and call them; ``answer_report`` renders all
21 answers as ``(id, response)`` text rows and replaces one answer table.

Plans are shaped for large tables: the segment table is aggregated per ticket or per flight
before it meets other tables, so a flight carrying a large share of all segments collapses
to one partial-aggregate row per task; extremes are scalar subqueries, and "top 1" is a
partial top-k rather than a sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import (
    concat_fields,
    elapsed_seconds,
    format_duration,
    stringify,
    truncating_div,
    utc_date,
    utc_day_start,
)
from contrail.operators.relational import (
    all_at_extreme,
    keep_groups_of_size,
    scalar,
    top_k,
)
from contrail.plans.common import ARRIVED, flight_duration, not_cancelled, segments_by_ticket
from contrail.session import write_scratch
from contrail.sources.tables import Tables

DEFAULT_CITY = "Rielven"
DEFAULT_DAY = dt.date(2026, 3, 13)
DEFAULT_PERIOD_START = dt.date(2026, 3, 1)
DEFAULT_PERIOD_DAYS = 30
DEFAULT_PARTY_SIZE = 3
DEFAULT_TOP_CITIES = 5
DEFAULT_LONG_HAUL_SECONDS = 10800


# ---------------------------------------------------------------- bookings and tickets


def _tickets_per_booking(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy("book_ref").agg(F.count("*").alias("n"))


def largest_booking(tickets: DataFrame) -> DataFrame:
    """One row: the most tickets in one booking; NULL when there are no tickets."""
    return _tickets_per_booking(tickets).agg(F.max("n").alias("max_tickets"))


def above_average_bookings(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings with more tickets than the mean over all bookings, compared exactly.

    The mean is T / B over every booking, ticketless ones included, so ``n > T / B`` is
    tested as ``n * B > T`` on integers.
    """
    t = scalar(tickets, F.count("*"))
    b = scalar(bookings, F.count("*"))
    return (
        _tickets_per_booking(tickets)
        .filter(F.col("n") * b > t)
        .agg(F.count("*").alias("above_average"))
    )


def repeated_parties(tickets: DataFrame) -> DataFrame:
    """Among bookings of the largest size, distinct passenger multisets seen at least twice."""
    per = _tickets_per_booking(tickets)
    largest = per.filter(F.col("n") == scalar(per, F.max("n"))).select("book_ref")
    parties = (
        tickets.join(largest, "book_ref", "left_semi")
        .groupBy("book_ref")
        .agg(F.sort_array(F.collect_list("passenger_id")).alias("party"))
    )
    return (
        parties.groupBy("party")
        .agg(F.count("*").alias("bookings"))
        .filter(F.col("bookings") >= 2)
        .agg(F.count("*").alias("repeated_parties"))
    )


def party_members(tickets: DataFrame, size: int = DEFAULT_PARTY_SIZE) -> DataFrame:
    """Every ticket of bookings with exactly ``size`` tickets, with a pipe-joined line."""
    cols = ["ticket_no", "book_ref", "passenger_id", "passenger_name", "contact_data"]
    return keep_groups_of_size(tickets.select(*cols), "book_ref", size).select(
        *cols, concat_fields("book_ref", "passenger_id", "passenger_name", "contact_data").alias("line")
    )


def _segments_per_ticket(tickets: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    per_ticket = ticket_flights.groupBy("ticket_no").agg(F.count("*").alias("segments"))
    return per_ticket.join(tickets.select("ticket_no", "book_ref", "passenger_id"), "ticket_no")


def _max_segments(per_ticket: DataFrame, keys: list[str]) -> DataFrame:
    return (
        per_ticket.groupBy(*keys)
        .agg(F.sum("segments").alias("n"))
        .agg(F.max("n").alias("max_segments"))
        .filter(F.col("max_segments").isNotNull())
    )


def max_segments_booking(tickets: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Most segment rows in one booking; no row when no segment has a ticket."""
    return _max_segments(_segments_per_ticket(tickets, ticket_flights), ["book_ref"])


def max_segments_booking_passenger(tickets: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Most segment rows one passenger holds within one booking."""
    return _max_segments(_segments_per_ticket(tickets, ticket_flights), ["book_ref", "passenger_id"])


def max_segments_passenger(tickets: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Most segment rows one passenger holds across all bookings."""
    return _max_segments(_segments_per_ticket(tickets, ticket_flights), ["passenger_id"])


_PASSENGER = ["passenger_id", "passenger_name", "contact_data"]


def _tied_passengers(rows: DataFrame, measure: str, extreme: str) -> DataFrame:
    """Groups of (id, name, contact) whose total equals the extreme per-passenger total.

    ``rows`` has one row per ticket. They are summed by group once, and passengers' totals come
    from the groups, so both levels share one pass over the tickets.
    """
    groups = rows.groupBy(*_PASSENGER).agg(F.sum(measure).alias("total"))
    per_id = groups.groupBy("passenger_id").agg(F.sum("total").alias("total"))
    return groups.filter(F.col("total") == scalar(per_id, (F.min if extreme == "min" else F.max)("total")))


def _lowest_spenders(rows: DataFrame) -> DataFrame:
    total = F.col("total").cast("decimal(20,2)")
    line = concat_fields(*_PASSENGER, stringify(total)).alias("line")
    return _tied_passengers(rows, "amount", "min").select(*_PASSENGER, total.alias("total_amount"), line)


def _longest_flyers(rows: DataFrame) -> DataFrame:
    line = concat_fields(*_PASSENGER, format_duration("total")).alias("line")
    return _tied_passengers(rows, "seconds", "max").select(*_PASSENGER, F.col("total").cast("long").alias("total_seconds"), line)


def lowest_spenders(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Passengers tied for the lowest total fare on flights that were not cancelled."""
    kept = flights.filter(not_cancelled()).select("flight_id")
    segs = segments_by_ticket(ticket_flights.select("ticket_no", "flight_id", "amount"), kept, "left_semi")
    per_ticket = segs.groupBy("ticket_no").agg(F.sum("amount").alias("amount"))
    return _lowest_spenders(per_ticket.join(tickets.select("ticket_no", *_PASSENGER), "ticket_no"))


def longest_flyers(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Passengers tied for the longest total time aboard arrived flights."""
    arrived = flight_duration(flights.filter(F.col("status") == ARRIVED)).select("flight_id", "duration")
    segs = segments_by_ticket(ticket_flights.select("ticket_no", "flight_id"), arrived)
    per_ticket = segs.groupBy("ticket_no").agg(F.sum("duration").alias("seconds"))
    return _longest_flyers(per_ticket.join(tickets.select("ticket_no", *_PASSENGER), "ticket_no"))


def ticket_totals(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Every ticket with what several questions ask of its segments.

    ``segments`` (NULL without any), ``kept`` and ``amount`` on flights that were not cancelled,
    ``flown`` and ``seconds`` on arrived flights.
    """
    attrs = flight_duration(flights).select("flight_id", "status", "duration")
    segs = segments_by_ticket(ticket_flights.select("ticket_no", "flight_id", "amount"), attrs, "left")
    arrived = F.col("status") == ARRIVED
    per_ticket = segs.groupBy("ticket_no").agg(
        F.count("*").alias("segments"),
        F.count_if(not_cancelled()).alias("kept"),
        F.sum(F.when(not_cancelled(), F.col("amount"))).alias("amount"),
        F.count_if(arrived).alias("flown"),
        F.sum(F.when(arrived, F.col("duration"))).alias("seconds"),
    )
    return tickets.select("ticket_no", "book_ref", *_PASSENGER).join(per_ticket, "ticket_no", "left")


# ---------------------------------------------------------------- route network


def multi_airport_cities(airports: DataFrame) -> DataFrame:
    """Cities with more than one airport, and how many."""
    return (
        airports.groupBy("city")
        .agg(F.count("*").alias("airports"))
        .filter(F.col("airports") > 1)
    )


def city_links(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Undirected city links as distinct ``(city, other)`` rows in both directions.

    Flights are first reduced to distinct airport pairs, so the large flight table shrinks
    to at most airports² rows before it meets the airport dimension. A flight between two
    airports of one city gives the self-link ``(city, city)``.
    """
    pairs = flights.select("departure_airport", "arrival_airport").distinct()
    dep = airports.select(F.col("airport_code").alias("departure_airport"), F.col("city").alias("city"))
    arr = airports.select(F.col("airport_code").alias("arrival_airport"), F.col("city").alias("other"))
    one_way = pairs.join(dep, "departure_airport").join(arr, "arrival_airport").select("city", "other")
    back = one_way.select(F.col("other").alias("city"), F.col("city").alias("other"))
    return one_way.unionByName(back).distinct()


def least_connected_cities(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Cities tied for the fewest linked cities; cities without flights are absent."""
    degrees = city_links(flights, airports).groupBy("city").agg(F.count("*").alias("linked_cities"))
    return all_at_extreme(degrees, "linked_cities", "min")


def unlinked_city_pairs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Unordered pairs of different cities with no direct flight either way.

    The answer is the complement of the link graph and so quadratic in the number of
    cities by definition. Cities come from the airport reference table, whose size does
    not grow with the flight data; the pairs are enumerated once over distinct cities.
    """
    cities = airports.select("city").distinct()
    pairs = (
        cities.select(F.col("city").alias("city1"))
        .crossJoin(cities.select(F.col("city").alias("city2")))
        .filter(F.col("city1") < F.col("city2"))
    )
    links = city_links(flights, airports).select(
        F.col("city").alias("city1"), F.col("other").alias("city2")
    )
    return pairs.join(links, ["city1", "city2"], "left_anti").select(
        "city1", "city2", F.concat_ws("|", "city1", "city2").alias("line")
    )


def cities_without_direct_link(flights: DataFrame, airports: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Cities with no direct flight to or from ``city``; empty if it has no airport."""
    partners = city_links(flights, airports).filter(F.col("city") == city).select(F.col("other").alias("city"))
    has_airport = scalar(airports.filter(F.col("city") == city), F.count("*")) > 0
    return (
        airports.select("city")
        .distinct()
        .filter((F.col("city") != city) & has_airport)
        .join(partners, "city", "left_anti")
    )


# ---------------------------------------------------------------- fleet and schedule


def most_flown_model(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """The aircraft model with the most arrived flights; ties go to the smaller model."""
    per_code = flights.filter(F.col("status") == ARRIVED).groupBy("aircraft_code").agg(F.count("*").alias("n"))
    per_model = per_code.join(aircrafts.select("aircraft_code", "model"), "aircraft_code").groupBy("model").agg(
        F.sum("n").alias("flights")
    )
    return top_k(per_model, [F.desc("flights"), F.asc("model")], 1)


def flight_totals(ticket_flights: DataFrame) -> DataFrame:
    """Per flight, its segment rows ``n`` and their fares ``revenue``."""
    return ticket_flights.groupBy("flight_id").agg(F.count("*").alias("n"), F.sum("amount").alias("revenue"))


def most_passengers_model(ticket_flights: DataFrame, flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """The aircraft model with the most segment rows on arrived flights."""
    return _most_passengers_model(flight_totals(ticket_flights), flights, aircrafts)


def _most_passengers_model(per_flight: DataFrame, flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    arrived = flights.filter(F.col("status") == ARRIVED).select("flight_id", "aircraft_code")
    per_code = per_flight.join(arrived, "flight_id").groupBy("aircraft_code").agg(F.sum("n").alias("n"))
    per_model = per_code.join(aircrafts.select("aircraft_code", "model"), "aircraft_code").groupBy("model").agg(
        F.sum("n").alias("segments")
    )
    return top_k(per_model, [F.desc("segments"), F.asc("model")], 1)


def net_overrun_minutes(flights: DataFrame) -> DataFrame:
    """Net minutes by which arrived flights' |actual| durations exceeded the schedule."""
    done = flights.filter(
        (F.col("status") == ARRIVED) & F.col("actual_departure").isNotNull() & F.col("actual_arrival").isNotNull()
    )
    overrun = F.abs(elapsed_seconds("actual_departure", "actual_arrival")) - elapsed_seconds(
        "scheduled_departure", "scheduled_arrival"
    )
    return done.agg(truncating_div(F.sum(overrun), 60).alias("overrun_minutes"))


def _departure_window(start: dt.date, days: int):
    end = start + dt.timedelta(days=days)
    ts = F.col("actual_departure")
    return (ts >= utc_day_start(start)) & (ts < utc_day_start(end))


def _as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def destinations_on_day(
    flights: DataFrame, airports: DataFrame, city: str = DEFAULT_CITY, day: dt.date | str = DEFAULT_DAY
) -> DataFrame:
    """Arrival cities of arrived flights that actually left ``city`` on UTC ``day``."""
    origin = airports.filter(F.col("city") == city).select(F.col("airport_code").alias("departure_airport"))
    left = (
        flights.filter((F.col("status") == ARRIVED) & _departure_window(_as_date(day), 1))
        .join(origin, "departure_airport", "left_semi")
        .select("arrival_airport")
    )
    dest = airports.select(F.col("airport_code").alias("arrival_airport"), "city")
    return left.join(dest, "arrival_airport").select("city").distinct()


def top_revenue_flight(flights: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """The arrived flight with the greatest fare total; ties go to the smaller flight_id."""
    return _top_revenue_flight(flights, flight_totals(ticket_flights))


def _top_revenue_flight(flights: DataFrame, per_flight: DataFrame) -> DataFrame:
    arrived = flights.filter(F.col("status") == ARRIVED).select("flight_id")
    candidates = per_flight.join(arrived, "flight_id").filter(F.col("revenue").isNotNull())
    return top_k(
        candidates.select("flight_id", F.col("revenue").cast("decimal(20,2)").alias("revenue")),
        [F.desc("revenue"), F.asc("flight_id")],
        1,
    )


def quietest_day(flights: DataFrame) -> DataFrame:
    """The UTC day with the fewest actual departures of flights not cancelled."""
    per_day = (
        flights.filter(not_cancelled() & F.col("actual_departure").isNotNull())
        .groupBy(utc_date("actual_departure").alias("day"))
        .agg(F.count("*").alias("departures"))
    )
    return top_k(per_day, [F.asc("departures"), F.asc("day")], 1)


def daily_departures(
    flights: DataFrame,
    airports: DataFrame,
    city: str = DEFAULT_CITY,
    start: dt.date | str = DEFAULT_PERIOD_START,
    days: int = DEFAULT_PERIOD_DAYS,
) -> DataFrame:
    """Departures from ``city`` in ``[start, start + days)`` and their truncated daily mean."""
    origin = airports.filter(F.col("city") == city).select(F.col("airport_code").alias("departure_airport"))
    counted = flights.filter(not_cancelled() & _departure_window(_as_date(start), days)).join(
        origin, "departure_airport", "left_semi"
    )
    n = F.count("*")
    return counted.agg(n.alias("departures"), truncating_div(n, days).alias("per_day"))


def long_haul_cities(
    flights: DataFrame,
    airports: DataFrame,
    k: int = DEFAULT_TOP_CITIES,
    threshold: int = DEFAULT_LONG_HAUL_SECONDS,
) -> DataFrame:
    """The ``k`` departure cities with the longest mean arrived-flight time above ``threshold``.

    The mean divides by every arrived flight, including those with a NULL duration.
    """
    arrived = flight_duration(flights.filter(F.col("status") == ARRIVED)).select("departure_airport", "duration")
    per_airport = arrived.groupBy("departure_airport").agg(
        F.sum("duration").alias("s"), F.count("*").alias("n")
    )
    dep = airports.select(F.col("airport_code").alias("departure_airport"), "city")
    per_city = per_airport.join(dep, "departure_airport").groupBy("city").agg(
        (F.sum("s") / F.sum("n")).alias("mean_seconds")
    )
    return top_k(per_city.filter(F.col("mean_seconds") > threshold), [F.desc("mean_seconds"), F.asc("city")], k)


# ---------------------------------------------------------------- the answer table

ANSWER_SCHEMA = "id int, response string"


def answer_rows(t: Tables) -> DataFrame:
    """All 21 answers with default parameters as ``(id int, response string)`` rows.

    What several questions ask of the segments is summed by ticket and by flight first and
    written, so the segment table is read twice and the ticket table once for all of them.
    """
    tickets, _ = write_scratch(ticket_totals(t.tickets, t.ticket_flights, t.flights), "answers")
    per_flight, _ = write_scratch(flight_totals(t.ticket_flights), "answers")
    with_segments = tickets.filter("segments IS NOT NULL")
    parts = [
        (1, largest_booking(tickets), "max_tickets"),
        (2, above_average_bookings(tickets, t.bookings), "above_average"),
        (3, repeated_parties(tickets), "repeated_parties"),
        (4, party_members(tickets), "line"),
        (5, _max_segments(with_segments, ["book_ref"]), "max_segments"),
        (6, _max_segments(with_segments, ["book_ref", "passenger_id"]), "max_segments"),
        (7, _max_segments(with_segments, ["passenger_id"]), "max_segments"),
        (8, _lowest_spenders(tickets.filter("kept > 0")), "line"),
        (9, _longest_flyers(tickets.filter("flown > 0")), "line"),
        (10, multi_airport_cities(t.airports), "city"),
        (11, least_connected_cities(t.flights, t.airports), "city"),
        (12, unlinked_city_pairs(t.flights, t.airports), "line"),
        (13, cities_without_direct_link(t.flights, t.airports), "city"),
        (14, most_flown_model(t.flights, t.aircrafts), "model"),
        (15, _most_passengers_model(per_flight, t.flights, t.aircrafts), "model"),
        (16, net_overrun_minutes(t.flights), "overrun_minutes"),
        (17, destinations_on_day(t.flights, t.airports), "city"),
        (18, _top_revenue_flight(t.flights, per_flight), "flight_id"),
        (19, quietest_day(t.flights), "day"),
        (20, daily_departures(t.flights, t.airports), "per_day"),
        (21, long_haul_cities(t.flights, t.airports), "city"),
    ]
    rendered = [
        df.select(F.lit(i).cast("int").alias("id"), stringify(F.col(col)).alias("response")) for i, df, col in parts
    ]
    out = rendered[0]
    for nxt in rendered[1:]:
        out = out.unionByName(nxt)
    return out


DEFAULT_ANSWER_TABLE = "airline.answers"


def answer_report(
    spark: SparkSession, base: str, table: str = DEFAULT_ANSWER_TABLE, path: str | None = None
) -> DataFrame:
    """Answer all questions over the tables in ``base`` and replace ``table`` with them."""
    from contrail.sources.sinks import overwrite_table

    overwrite_table(answer_rows(Tables(spark, base)), table, path=path)
    return spark.table(table)


# ---------------------------------------------------------------- jobs over a table folder


def run_largest_booking(spark: SparkSession, base: str) -> DataFrame:
    return largest_booking(Tables(spark, base).tickets)


def run_above_average_bookings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return above_average_bookings(t.tickets, t.bookings)


def run_repeated_parties(spark: SparkSession, base: str) -> DataFrame:
    return repeated_parties(Tables(spark, base).tickets)


def run_party_members(spark: SparkSession, base: str, size: int = DEFAULT_PARTY_SIZE) -> DataFrame:
    return party_members(Tables(spark, base).tickets, size)


def run_max_segments_booking(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return max_segments_booking(t.tickets, t.ticket_flights)


def run_max_segments_booking_passenger(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return max_segments_booking_passenger(t.tickets, t.ticket_flights)


def run_max_segments_passenger(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return max_segments_passenger(t.tickets, t.ticket_flights)


def run_lowest_spenders(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lowest_spenders(t.tickets, t.ticket_flights, t.flights)


def run_longest_flyers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return longest_flyers(t.tickets, t.ticket_flights, t.flights)


def run_multi_airport_cities(spark: SparkSession, base: str) -> DataFrame:
    return multi_airport_cities(Tables(spark, base).airports)


def run_least_connected_cities(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return least_connected_cities(t.flights, t.airports)


def run_unlinked_city_pairs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return unlinked_city_pairs(t.flights, t.airports)


def run_cities_without_direct_link(spark: SparkSession, base: str, city: str = DEFAULT_CITY) -> DataFrame:
    t = Tables(spark, base)
    return cities_without_direct_link(t.flights, t.airports, city)


def run_most_flown_model(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return most_flown_model(t.flights, t.aircrafts)


def run_most_passengers_model(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return most_passengers_model(t.ticket_flights, t.flights, t.aircrafts)


def run_net_overrun_minutes(spark: SparkSession, base: str) -> DataFrame:
    return net_overrun_minutes(Tables(spark, base).flights)


def run_destinations_on_day(
    spark: SparkSession, base: str, city: str = DEFAULT_CITY, day: dt.date | str = DEFAULT_DAY
) -> DataFrame:
    t = Tables(spark, base)
    return destinations_on_day(t.flights, t.airports, city, day)


def run_top_revenue_flight(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_revenue_flight(t.flights, t.ticket_flights)


def run_quietest_day(spark: SparkSession, base: str) -> DataFrame:
    return quietest_day(Tables(spark, base).flights)


def run_daily_departures(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_departures(t.flights, t.airports)


def run_long_haul_cities(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return long_haul_cities(t.flights, t.airports)
