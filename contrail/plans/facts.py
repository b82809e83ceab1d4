"""The wide segment table: every sold segment with its booking, passenger, flight, cities and aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import utc_date
from contrail.plans.common import segments_with_flights
from contrail.session import remove_scratch, write_scratch
from contrail.sources.sinks import overwrite_partitioned, overwrite_table
from contrail.sources.tables import Tables


def segment_facts(t: Tables) -> tuple[DataFrame, DataFrame, str]:
    """Facts and quarantine, which together hold each distinct segment row once.

    A segment whose ticket or flight is unknown goes to quarantine with its ``reason``. Missing
    bookings, airports and aircraft leave NULLs. Both read the joined segments from one scratch
    folder, which is returned too. Segments are dealt out by ticket once, for removing repeats and
    for meeting their tickets, which bring their booking's date along.
    """
    flights = t.flights.select(
        "flight_id", "flight_no", "status", "scheduled_departure", "departure_airport", "arrival_airport", "aircraft_code"
    ).withColumn("_flight", F.lit(True))
    tickets = t.tickets.select("ticket_no", "book_ref", "passenger_id").withColumn("_ticket", F.lit(True))
    tickets = tickets.join(t.bookings.select("book_ref", "book_date"), "book_ref", "left")
    segments = t.ticket_flights.repartition("ticket_no").distinct()
    joined = segments_with_flights(segments.join(tickets, "ticket_no", "left"), flights, "left", t.ticket_flights)
    judged, staged = write_scratch(joined, "facts")
    reason = F.when(F.col("_ticket").isNull(), "unknown ticket").when(F.col("_flight").isNull(), "unknown flight")
    cities = {
        side: t.airports.select(F.col("airport_code").alias(f"{side}_airport"), F.col("city").alias(f"{side}_city"))
        for side in ("departure", "arrival")
    }
    facts = (
        judged.filter(reason.isNull())
        .join(cities["departure"], "departure_airport", "left")
        .join(cities["arrival"], "arrival_airport", "left")
        .join(t.aircrafts.select("aircraft_code", "model"), "aircraft_code", "left")
        .select(
            *segments.columns, "book_ref", "book_date", "passenger_id", "flight_no", "status", "scheduled_departure",
            "departure_city", "arrival_city", "model", utc_date("scheduled_departure").alias("flight_date"),
        )
    )
    return facts, judged.filter(reason.isNotNull()).select(*segments.columns, reason.alias("reason")), staged


def load_segment_facts(
    spark: SparkSession, base: str, table: str = "airline.segment_facts", quarantine_table: str = "airline.segment_quarantine"
) -> DataFrame:
    """Replace the segment table, partitioned by the UTC date of scheduled departure, and its quarantine."""
    facts, quarantine, staged = segment_facts(Tables(spark, base))
    overwrite_partitioned(facts, table, "flight_date")
    overwrite_table(quarantine, quarantine_table)
    remove_scratch(spark, staged)
    return spark.table(table)
