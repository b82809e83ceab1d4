"""Operational airline reports: loads, routes, revenue, passengers, schedules and sketches.

Segment rows are pre-aggregated per flight (or per flight and fare class) before they meet
the flights table wherever a report allows it; the partial aggregation on each executor
collapses a flight holding a large share of all segments. Where per-row flight attributes
are needed, the join salts that flight's rows across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions import elapsed_seconds, utc_date, utc_month
from contrail.operators.relational import except_distinct, top_k
from contrail.plans.common import ARRIVED, CANCELLED, DEPARTED, not_cancelled, segments_by_ticket, segments_with_flights
from contrail.sources.tables import Tables

DEFAULT_GRACE_MINUTES = 15
DEFAULT_FLYERS = 100
HLL_LG_K = 14


def flight_load_factor(flights: DataFrame, ticket_flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Per flight: distinct booked tickets against the seats of its aircraft."""
    booked = (
        ticket_flights.select("flight_id", "ticket_no")
        .distinct()
        .groupBy("flight_id")
        .agg(F.count("*").alias("booked"))
    )
    capacity = seats.groupBy("aircraft_code").agg(F.count("*").alias("seats"))
    out = (
        flights.select("flight_id", "aircraft_code")
        .join(booked, "flight_id", "left")
        .join(capacity, "aircraft_code", "left")
        .select(
            "flight_id",
            "aircraft_code",
            F.coalesce("booked", F.lit(0)).cast("long").alias("booked"),
            F.coalesce("seats", F.lit(0)).cast("long").alias("seats"),
        )
    )
    return out.withColumn(
        "load_factor", F.when(F.col("seats") > 0, F.col("booked") / F.col("seats"))
    )


def overbooked_flight_classes(flights: DataFrame, ticket_flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Flight and fare-class pairs with more distinct booked tickets than seats of that class."""
    booked = (
        ticket_flights.select("flight_id", "fare_conditions", "ticket_no")
        .distinct()
        .groupBy("flight_id", "fare_conditions")
        .agg(F.count("*").alias("booked"))
    )
    capacity = seats.groupBy("aircraft_code", "fare_conditions").agg(F.count("*").alias("capacity"))
    return (
        booked.join(flights.select("flight_id", "aircraft_code"), "flight_id")
        .join(capacity, ["aircraft_code", "fare_conditions"], "left")
        .select(
            "flight_id",
            "fare_conditions",
            "booked",
            F.coalesce("capacity", F.lit(0)).cast("long").alias("capacity"),
        )
        .filter(F.col("booked") > F.col("capacity"))
    )


def route_on_time_stats(flights: DataFrame, grace_minutes: int = DEFAULT_GRACE_MINUTES) -> DataFrame:
    """Per directed route: arrived flights, on-time arrivals within ``grace`` and mean delay."""
    done = flights.filter((F.col("status") == ARRIVED) & F.col("actual_arrival").isNotNull())
    on_time = F.unix_micros("actual_arrival") <= F.unix_micros("scheduled_arrival") + F.lit(
        grace_minutes * 60 * 1_000_000
    )
    n = F.count("*")
    return done.groupBy("departure_airport", "arrival_airport").agg(
        n.alias("flights"),
        F.count(F.when(on_time, 1)).alias("on_time"),
        (F.count(F.when(on_time, 1)) / n).alias("on_time_share"),
        F.avg(elapsed_seconds("scheduled_arrival", "actual_arrival")).alias("mean_delay_seconds"),
    )


def airport_daily_departures(flights: DataFrame) -> DataFrame:
    """Actual departures of flights not cancelled, per airport and UTC day."""
    return (
        flights.filter(not_cancelled() & F.col("actual_departure").isNotNull())
        .groupBy("departure_airport", utc_date("actual_departure").alias("day"))
        .agg(F.count("*").alias("departures"))
    )


def passenger_itineraries(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Per ticket: its distinct flights as a route in scheduled order, first and last times."""
    legs = flights.select(
        "flight_id",
        "scheduled_departure",
        "scheduled_arrival",
        F.concat_ws("-", "departure_airport", "arrival_airport").alias("leg"),
    )
    pairs = ticket_flights.select("ticket_no", "flight_id").distinct()
    joined = segments_with_flights(pairs, legs, table=ticket_flights).join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
    ordered = F.sort_array(F.collect_list(F.struct("scheduled_departure", "flight_id", "leg")))
    return joined.groupBy("ticket_no", "passenger_id").agg(
        F.count("*").alias("segments"),
        F.min("scheduled_departure").alias("first_departure"),
        F.max("scheduled_arrival").alias("last_arrival"),
        F.array_join(F.transform(ordered, lambda s: s["leg"]), " ").alias("route"),
    )


def revenue_by_fare_class_month(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Segments and fare revenue per UTC month of scheduled departure and fare class."""
    per_flight = ticket_flights.groupBy("flight_id", "fare_conditions").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount")
    )
    kept = flights.filter(not_cancelled()).select("flight_id", utc_month("scheduled_departure").alias("month"))
    return (
        per_flight.join(kept, "flight_id")
        .groupBy("month", "fare_conditions")
        .agg(F.sum("n").alias("segments"), F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    )


def frequent_flyers(
    tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame, k: int = DEFAULT_FLYERS
) -> DataFrame:
    """The ``k`` passengers with the most distinct arrived flights, ranked 1 to k."""
    arrived = flights.filter(F.col("status") == ARRIVED).select("flight_id")
    pairs = segments_with_flights(ticket_flights.select("ticket_no", "flight_id").distinct(), arrived, "left_semi", ticket_flights)
    per_passenger = (
        pairs.join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
        .select("passenger_id", "flight_id")
        .distinct()
        .groupBy("passenger_id")
        .agg(F.count("*").alias("flights"))
    )
    order = [F.desc("flights"), F.asc("passenger_id")]
    best = top_k(per_passenger, order, k)
    # The window runs over at most k rows that the top-k already reduced to.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def booking_size_histogram(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """How many bookings have each ticket count, ticketless bookings as size 0."""
    sizes = tickets.groupBy("book_ref").agg(F.count("*").alias("n"))
    return (
        bookings.select("book_ref")
        .join(sizes, "book_ref", "left")
        .groupBy(F.coalesce("n", F.lit(0)).cast("long").alias("size"))
        .agg(F.count("*").alias("bookings"))
    )


def aircraft_utilization(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Arrived flights and block hours per aircraft type and UTC day of departure."""
    done = flights.filter(
        (F.col("status") == ARRIVED) & F.col("actual_departure").isNotNull() & F.col("actual_arrival").isNotNull()
    )
    per_day = done.groupBy("aircraft_code", utc_date("actual_departure").alias("day")).agg(
        F.count("*").alias("flights"),
        (F.sum(elapsed_seconds("actual_departure", "actual_arrival")) / 3600).alias("block_hours"),
    )
    return per_day.join(aircrafts.select("aircraft_code", "model"), "aircraft_code", "left").select(
        "aircraft_code", "model", "day", "flights", "block_hours"
    )


def passenger_totals(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Per passenger: segments and spend on flights not cancelled, seconds aboard arrived ones."""
    attrs = flights.select(
        "flight_id", "status", elapsed_seconds("actual_departure", "actual_arrival").alias("duration")
    )
    segs = segments_by_ticket(ticket_flights.select("ticket_no", "flight_id", "amount"), attrs)
    kept = not_cancelled()
    per_ticket = segs.groupBy("ticket_no").agg(
        F.count(F.when(kept, 1)).alias("segments"),
        F.sum(F.when(kept, F.col("amount"))).alias("spend"),
        F.sum(F.when(F.col("status") == ARRIVED, F.col("duration"))).alias("seconds"),
    )
    return (
        per_ticket.join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
        .groupBy("passenger_id")
        .agg(
            F.sum("segments").alias("segments"),
            F.sum("spend").cast("decimal(20,2)").alias("spend"),
            F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("arrived_seconds"),
        )
    )


def airport_cancellation_rates(flights: DataFrame) -> DataFrame:
    """Per departure airport: cancelled and operated flights and the cancellation rate."""
    status = F.col("status")
    per = flights.groupBy("departure_airport").agg(
        F.count(F.when(status == CANCELLED, 1)).alias("cancelled"),
        F.count(F.when(status.isin(ARRIVED, DEPARTED), 1)).alias("operated"),
    )
    counted = F.col("cancelled") + F.col("operated")
    return per.filter(counted > 0).withColumn("rate", F.col("cancelled") / counted)


def daily_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings made and their quoted amounts per UTC day."""
    return bookings.groupBy(utc_date("book_date").alias("day")).agg(
        F.count("*").alias("bookings"), F.sum("total_amount").alias("amount")
    )


def route_revenue(flights: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Per directed route: arrived flights, their segment rows and fare revenue."""
    per_flight = ticket_flights.groupBy("flight_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    arrived = flights.filter(F.col("status") == ARRIVED).select("flight_id", "departure_airport", "arrival_airport")
    return (
        arrived.join(per_flight, "flight_id", "left")
        .groupBy("departure_airport", "arrival_airport")
        .agg(
            F.count("*").alias("flights"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("segments"),
            F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        )
    )


def cancelled_segment_contacts(flights: DataFrame, ticket_flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Distinct (flight, ticket) pairs on cancelled flights with the passenger's contacts."""
    cancelled = flights.filter(F.col("status") == CANCELLED).select("flight_id", "flight_no", "scheduled_departure")
    held = segments_with_flights(ticket_flights.select("flight_id", "ticket_no"), cancelled).distinct()
    return held.join(
        tickets.select("ticket_no", "passenger_id", "passenger_name", "contact_data"), "ticket_no"
    ).select(
        "flight_id", "flight_no", "scheduled_departure", "ticket_no", "passenger_id", "passenger_name", "contact_data"
    )


def routes_never_flown(flights: DataFrame) -> DataFrame:
    """Directed routes in the schedule on which no flight has arrived yet."""
    route = ["departure_airport", "arrival_airport"]
    return except_distinct(flights.select(*route), flights.filter(F.col("status") == ARRIVED).select(*route))


# ---------------------------------------------------------------- approximate reports


def approx_distinct_passengers_by_route(
    tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame, lg_k: int = HLL_LG_K
) -> DataFrame:
    """Estimated distinct passengers per directed route of arrived flights.

    Passengers are sketched per flight with mergeable HLL sketches, which aggregate
    partially before any shuffle; the per-flight sketches meet the flights table one row
    per flight and are merged per route. The set of routes is exact.
    """
    per_flight = (
        ticket_flights.select("ticket_no", "flight_id")
        .join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
        .groupBy("flight_id")
        .agg(F.hll_sketch_agg("passenger_id", lg_k).alias("sketch"))
    )
    arrived = flights.filter(F.col("status") == ARRIVED).select("flight_id", "departure_airport", "arrival_airport")
    return (
        per_flight.join(arrived, "flight_id")
        .groupBy("departure_airport", "arrival_airport")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("passengers"))
    )


def approx_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per airport."""
    moved = flights.filter(F.col("status").isin(ARRIVED, DEPARTED) & F.col("actual_departure").isNotNull())
    delay = elapsed_seconds("scheduled_departure", "actual_departure")
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return moved.groupBy("departure_airport").agg(F.count("*").alias("flights"), q.alias("q")).select(
        "departure_airport",
        "flights",
        F.col("q")[0].cast("double").alias("p50_delay"),
        F.col("q")[1].cast("double").alias("p90_delay"),
    )


def approx_booking_amount_quantiles(bookings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of booking amounts per UTC month of booking."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.99], accuracy)
    return bookings.groupBy(utc_month("book_date").alias("month")).agg(
        F.count("*").alias("bookings"), q.alias("q")
    ).select(
        "month",
        "bookings",
        F.col("q")[0].alias("p50_amount"),
        F.col("q")[1].alias("p99_amount"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def run_flight_load_factor(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return flight_load_factor(t.flights, t.ticket_flights, t.seats)


def run_overbooked_flight_classes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return overbooked_flight_classes(t.flights, t.ticket_flights, t.seats)


def run_route_on_time_stats(spark: SparkSession, base: str) -> DataFrame:
    return route_on_time_stats(Tables(spark, base).flights)


def run_airport_daily_departures(spark: SparkSession, base: str) -> DataFrame:
    return airport_daily_departures(Tables(spark, base).flights)


def run_passenger_itineraries(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return passenger_itineraries(t.tickets, t.ticket_flights, t.flights)


def run_revenue_by_fare_class_month(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return revenue_by_fare_class_month(t.ticket_flights, t.flights)


def run_frequent_flyers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return frequent_flyers(t.tickets, t.ticket_flights, t.flights)


def run_booking_size_histogram(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return booking_size_histogram(t.bookings, t.tickets)


def run_aircraft_utilization(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return aircraft_utilization(t.flights, t.aircrafts)


def run_passenger_totals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return passenger_totals(t.tickets, t.ticket_flights, t.flights)


def run_airport_cancellation_rates(spark: SparkSession, base: str) -> DataFrame:
    return airport_cancellation_rates(Tables(spark, base).flights)


def run_daily_bookings(spark: SparkSession, base: str) -> DataFrame:
    return daily_bookings(Tables(spark, base).bookings)


def run_route_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return route_revenue(t.flights, t.ticket_flights)


def run_routes_never_flown(spark: SparkSession, base: str) -> DataFrame:
    return routes_never_flown(Tables(spark, base).flights)


def run_cancelled_segment_contacts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cancelled_segment_contacts(t.flights, t.ticket_flights, t.tickets)


def run_approx_distinct_passengers_by_route(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approx_distinct_passengers_by_route(t.tickets, t.ticket_flights, t.flights)


def run_approx_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_delay_quantiles(Tables(spark, base).flights)


def run_approx_booking_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_booking_amount_quantiles(Tables(spark, base).bookings)
