"""Checks of bookings and aircraft against the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions import utc_date
from contrail.functions.columns import whole_seconds
from contrail.plans.common import not_cancelled, segments_with_flights
from contrail.sources.tables import Tables

PERIOD_SECONDS = 6 * 3600
TURNAROUND_MINUTES = 45


def impossible_bookings(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Pairs of segments that one passenger can't both fly, as the flights overlap or are the same.

    Of two flights that overlap, one departs while the other is under way. So each segment is
    looked up by the six-hour period of its departure among the periods that the passenger's
    other flights touch, and a passenger with very many segments is spread over time. Repeated
    segments count once; cancelled flights and those without a status are left out.
    """
    flown = flights.filter(not_cancelled()).select("flight_id", F.col("scheduled_departure").alias("departs"), F.col("scheduled_arrival").alias("arrives"))
    held = segments_with_flights(ticket_flights.select("ticket_no", "flight_id").distinct(), flown, table=ticket_flights)
    held = held.join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
    first, last = (F.floor(whole_seconds(c) / PERIOD_SECONDS) for c in ("departs", "arrives"))
    segment = F.struct("departs", "flight_id", "ticket_no", "arrives")
    later = held.select("passenger_id", first.alias("period"), segment.alias("b"))
    under_way = held.select("passenger_id", F.explode(F.sequence(first, F.greatest(first, last))).alias("period"), segment.alias("a"))
    overlap = (F.col("a.departs") < F.col("b.arrives")) & (F.col("b.departs") < F.col("a.arrives"))
    pairs = under_way.join(later, ["passenger_id", "period"]).filter(
        (F.col("a") < F.col("b")) & (overlap | (F.col("a.flight_id") == F.col("b.flight_id")))
    )
    ends = F.sort_array(F.array(*[F.struct(f"{s}.flight_id", f"{s}.ticket_no") for s in "ab"]))
    return pairs.select("passenger_id", ends.alias("e")).select(
        "passenger_id",
        F.col("e")[0]["ticket_no"].alias("ticket_no"),
        F.col("e")[0]["flight_id"].alias("flight_id"),
        F.col("e")[1]["ticket_no"].alias("other_ticket_no"),
        F.col("e")[1]["flight_id"].alias("other_flight_id"),
    )


def fleet_requirements(flights: DataFrame, turnaround: int = TURNAROUND_MINUTES) -> DataFrame:
    """Aircraft of each type that must stand at each airport at first, so that every flight finds one.

    An aircraft is ready again ``turnaround`` minutes after its arrival. The need is the highest
    running total of departures less aircraft that became ready. Totals run within each day first
    and over whole days afterwards, so a busy airport's flights never meet in one task.
    """
    planned = flights.filter(not_cancelled())
    ready = F.col("scheduled_arrival") + F.make_dt_interval(mins=F.lit(turnaround))
    leaving = planned.select("aircraft_code", F.col("departure_airport").alias("airport_code"), F.col("scheduled_departure").alias("at"), F.lit(1).alias("out"), F.lit(0).alias("back"))
    landing = planned.select("aircraft_code", F.col("arrival_airport").alias("airport_code"), ready.alias("at"), F.lit(0).alias("out"), F.lit(1).alias("back"))
    place = ["aircraft_code", "airport_code"]
    totals = [F.sum("out").alias("out"), F.sum("back").alias("back")]
    moments = leaving.unionByName(landing).groupBy(*place, "at").agg(*totals).withColumn("day", utc_date("at"))
    missing = F.sum(F.col("out") - F.col("back"))
    in_day = moments.withColumn("missing", missing.over(Window.partitionBy(*place, "day").orderBy("at")))
    days = in_day.groupBy(*place, "day").agg(*totals, F.max("missing").alias("peak"))
    earlier = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    needs = days.withColumn("needed", F.coalesce(missing.over(earlier), F.lit(0)) + F.col("peak"))
    return needs.groupBy(*place).agg(
        F.sum("out").alias("departures"), F.sum("back").alias("arrivals"), F.greatest(F.max("needed"), F.lit(0)).alias("aircraft_needed")
    )


# ---------------------------------------------------------------- jobs over a table folder


def run_impossible_bookings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return impossible_bookings(t.tickets, t.ticket_flights, t.flights)


def run_fleet_requirements(spark: SparkSession, base: str) -> DataFrame:
    return fleet_requirements(Tables(spark, base).flights)
