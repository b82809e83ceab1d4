"""Data-quality jobs: repeats, integrity counts, contact conflicts and rule-based quarantines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import is_json_object
from contrail.functions.jsontext import STRICT
from contrail.operators.relational import scalar
from contrail.plans.common import ARRIVED, DEPARTED
from contrail.plans.registry import _first_failed, split_valid
from contrail.sources.tables import Tables

# Flight statuses accepted by the flight checks.
FLIGHT_STATUSES = ["Scheduled", "On Time", "Delayed", "Departed", "Arrived", "Cancelled"]


def distinct_segments(ticket_flights: DataFrame) -> DataFrame:
    """Each distinct segment row once; conflicting versions of one segment are all kept."""
    return ticket_flights.distinct()


def segment_integrity_report(ticket_flights: DataFrame, tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """One row of counts: repeats, conflicting keys, orphans, missing and zero amounts.

    Orphan checks first count segment rows per flight and per ticket, so the anti-joins
    see one row per key and a hot flight is just one row.
    """
    tf = ticket_flights
    distinct_rows = tf.distinct()
    conflicting = (
        distinct_rows.groupBy("ticket_no", "flight_id")
        .agg(F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    per_flight = tf.groupBy("flight_id").agg(F.count("*").alias("n"))
    per_ticket = tf.groupBy("ticket_no").agg(F.count("*").alias("n"))
    unknown_flight = per_flight.join(flights.select("flight_id"), "flight_id", "left_anti")
    unknown_ticket = per_ticket.join(tickets.select("ticket_no"), "ticket_no", "left_anti")

    def zero_if_null(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long")

    rows = scalar(tf, F.count("*"))
    return tf.sparkSession.range(1).select(
        rows.alias("rows"),
        (rows - scalar(distinct_rows, F.count("*"))).alias("repeated_rows"),
        scalar(conflicting, F.count("*")).alias("conflicting_keys"),
        zero_if_null(scalar(unknown_flight, F.sum("n"))).alias("unknown_flight"),
        zero_if_null(scalar(unknown_ticket, F.sum("n"))).alias("unknown_ticket"),
        scalar(tf, F.count(F.when(F.col("amount").isNull(), 1))).alias("null_amount"),
        scalar(tf, F.count(F.when(F.col("amount") == 0, 1))).alias("zero_amount"),
    )


def passenger_contact_conflicts(tickets: DataFrame) -> DataFrame:
    """Passengers whose tickets disagree on name spelling or (non-NULL) contact text."""
    per = tickets.groupBy("passenger_id").agg(
        F.countDistinct("passenger_name").alias("names"),
        F.countDistinct("contact_data").alias("contacts"),
        F.count("*").alias("tickets"),
        F.count(F.when(F.col("contact_data").isNull(), 1)).alias("null_contacts"),
    )
    return per.filter((F.col("names") > 1) | (F.col("contacts") > 1))


def passenger_contacts_parsed(tickets: DataFrame) -> DataFrame:
    """Phone and email from each ticket's JSON contact text, flagging text that is not an object."""
    ok = is_json_object("contact_data")
    contact = F.from_json("contact_data", "phone string, email string", STRICT)
    return tickets.select(
        "ticket_no",
        "passenger_id",
        F.when(ok, contact.phone).alias("phone"),
        F.when(ok, contact.email).alias("email"),
        ok.alias("contact_valid"),
    )


def flight_rules(flights: DataFrame, airports: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Flights with airport-existence flags, and the flight rules in reporting order."""
    codes = airports.select("airport_code").distinct()
    dep = codes.select(F.col("airport_code").alias("departure_airport"), F.lit(True).alias("_dep_known"))
    arr = codes.select(F.col("airport_code").alias("arrival_airport"), F.lit(True).alias("_arr_known"))
    flagged = flights.join(dep, "departure_airport", "left").join(arr, "arrival_airport", "left")
    status = F.col("status")
    moved = status.isin(DEPARTED, ARRIVED)
    rules = [
        ("R1", status.isin(*FLIGHT_STATUSES)),
        ("R2", F.col("actual_departure").isNotNull() == moved),
        ("R3", F.col("actual_arrival").isNotNull() == (status == ARRIVED)),
        ("R4", F.col("scheduled_arrival") > F.col("scheduled_departure")),
        (
            "R5",
            F.col("actual_arrival").isNull()
            | F.col("actual_departure").isNull()
            | (F.col("actual_arrival") > F.col("actual_departure")),
        ),
        ("R6", F.coalesce(F.col("_dep_known"), F.lit(False)) & F.coalesce(F.col("_arr_known"), F.lit(False))),
    ]
    return flagged, rules


def flights_validation_quarantine(
    flights: DataFrame,
    airports: DataFrame,
    clean_table: str = "quality.flights_clean",
    quarantine_table: str = "quality.flights_quarantine",
) -> DataFrame:
    """Check every flight, write valid ones unchanged and the rest with the first broken rule."""
    flagged, rules = flight_rules(flights, airports)
    checked = flagged.withColumn("_reason", _first_failed(rules)).select(*flights.columns, "_reason")
    return split_valid(checked, clean_table, quarantine_table, "flight_id")


def run_distinct_segments(spark: SparkSession, base: str) -> DataFrame:
    return distinct_segments(Tables(spark, base).ticket_flights)


def run_segment_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return segment_integrity_report(t.ticket_flights, t.tickets, t.flights)


def run_passenger_contact_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return passenger_contact_conflicts(Tables(spark, base).tickets)


def run_passenger_contacts_parsed(spark: SparkSession, base: str) -> DataFrame:
    return passenger_contacts_parsed(Tables(spark, base).tickets)


def run_flights_validation_quarantine(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return flights_validation_quarantine(t.flights, t.airports)
