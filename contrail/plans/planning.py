"""Schedule planning: how routes fill up, where to rebook passengers, how fast airports are reached."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions import utc_date
from contrail.functions.columns import epoch_seconds, whole_seconds
from contrail.operators.skew import skewed_join
from contrail.plans.common import CANCELLED, not_cancelled, segments_with_flights
from contrail.sources.tables import Tables

ROUTE = ["departure_airport", "arrival_airport"]
REBOOKING_HOURS = 48


def booked_by_class(ticket_flights: DataFrame) -> DataFrame:
    """Distinct tickets per flight and fare class."""
    held = ticket_flights.select("flight_id", "fare_conditions", "ticket_no").distinct()
    return held.groupBy("flight_id", "fare_conditions").agg(F.count("*").alias("booked"))


def route_load_trend(flights: DataFrame, ticket_flights: DataFrame, flight_capacity: DataFrame) -> DataFrame:
    """Per directed route and week: booked against offered seats, and the change since the last week flown.

    Weeks start on Monday, UTC. Cancelled flights and flights without a capacity are left out.
    """
    seats = flight_capacity.groupBy("flight_id").agg(F.sum("seats").alias("seats"))
    booked = ticket_flights.select("flight_id", "ticket_no").distinct().groupBy("flight_id").agg(F.count("*").alias("booked"))
    week = F.trunc(utc_date("scheduled_departure"), "week").alias("week")
    weeks = (
        flights.filter(not_cancelled())
        .select("flight_id", *ROUTE, week)
        .join(seats, "flight_id")
        .join(booked, "flight_id", "left")
        .groupBy(*ROUTE, "week")
        .agg(
            F.count("*").alias("flights"),
            F.sum("seats").alias("seats"),
            F.coalesce(F.sum("booked"), F.lit(0)).cast("long").alias("booked"),
        )
        .withColumn("load_factor", F.when(F.col("seats") > 0, F.col("booked") / F.col("seats")))
    )
    before = F.lag("load_factor").over(Window.partitionBy(*ROUTE).orderBy("week"))
    return weeks.withColumn("change", F.col("load_factor") - before)


def rebooking_options(
    flights: DataFrame, ticket_flights: DataFrame, flight_capacity: DataFrame, hours: int = REBOOKING_HOURS
) -> DataFrame:
    """Later flights with free seats of the same class for each segment on a cancelled flight.

    Flights meet on their route and a period of ``hours``, so a busy route is compared only
    with its neighbours in time. Options are found per cancelled flight and class before the
    segments join them.
    """
    period = F.floor(whole_seconds("scheduled_departure") / (hours * 3600))
    cancelled = flights.filter(F.col("status") == CANCELLED).select(
        "flight_id", *ROUTE, F.unix_micros("scheduled_departure").alias("left_at"), F.explode(F.array(period, period + 1)).alias("period")
    )
    free = flight_capacity.join(booked_by_class(ticket_flights), ["flight_id", "fare_conditions"], "left").select(
        "flight_id", "fare_conditions", (F.col("seats") - F.coalesce("booked", F.lit(0))).cast("long").alias("free_seats")
    )
    offers = (
        flights.filter(not_cancelled())
        .select("flight_id", *ROUTE, period.alias("period"), F.col("scheduled_departure").alias("option_departure"))
        .join(free.filter("free_seats >= 1"), "flight_id")
        .withColumnRenamed("flight_id", "option_flight_id")
    )
    wait = F.unix_micros("option_departure") - F.col("left_at")
    held = F.struct("flight_id", "fare_conditions").alias("held")
    options = (
        cancelled.join(offers, [*ROUTE, "period"])
        .filter((wait > 0) & (wait <= hours * 3_600_000_000))
        .select(held, "option_flight_id", "option_departure", "free_seats")
    )
    segments = segments_with_flights(
        ticket_flights.select("ticket_no", "flight_id", "fare_conditions"),
        flights.filter(F.col("status") == CANCELLED).select("flight_id"),
        "left_semi",
    ).distinct()
    return skewed_join(segments.select("ticket_no", held), options, "held").select(
        "ticket_no", "held.flight_id", "held.fare_conditions", "option_flight_id", "option_departure", "free_seats"
    )


def earliest_arrivals(
    flights: DataFrame, origin: str = "OOR", start: dt.datetime | str = "2026-03-13", transfer_minutes: int = 45
) -> DataFrame:
    """The earliest scheduled arrival at every airport that can be reached from ``origin``.

    ``start`` is UTC. Each pass follows the flights from the airports whose arrival improved in
    the pass before, until none does. Between passes only one time per airport is held.
    """
    spark = flights.sparkSession
    begin, transfer = epoch_seconds(start) * 1_000_000, transfer_minutes * 60_000_000
    legs = flights.filter(not_cancelled() & (F.col("scheduled_departure") >= F.timestamp_micros(F.lit(begin)))).select(
        *ROUTE, F.unix_micros("scheduled_departure").alias("leaves"), F.unix_micros("scheduled_arrival").alias("lands")
    )
    reached: dict[str, int] = {}
    improved = {origin: begin - transfer}
    while improved:
        ready = spark.createDataFrame([(a, t + transfer) for a, t in improved.items()], "departure_airport string, ready long")
        taken = legs.join(F.broadcast(ready), "departure_airport").filter("leaves >= ready")
        found = taken.groupBy("arrival_airport").agg(F.min("lands")).collect()
        improved = {a: t for a, t in found if a != origin and (a not in reached or t < reached[a])}
        reached |= improved
    times = spark.createDataFrame(list(reached.items()), "airport_code string, lands long")
    return times.select("airport_code", F.timestamp_micros("lands").alias("earliest_arrival"))


# ---------------------------------------------------------------- jobs over a table folder


def run_route_load_trend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return route_load_trend(t.flights, t.ticket_flights, t.flight_capacity)


def run_rebooking_options(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return rebooking_options(t.flights, t.ticket_flights, t.flight_capacity)


def run_earliest_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return earliest_arrivals(Tables(spark, base).flights)
