"""Pieces shared by the airline jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import elapsed_seconds
from contrail.operators.skew import spread_join

ARRIVED = "Arrived"
CANCELLED = "Cancelled"
DEPARTED = "Departed"


def not_cancelled(status: str = "status"):
    """``status <> 'Cancelled'``; a NULL status is dropped, as SQL three-valued logic does."""
    return F.col(status) != CANCELLED


def segments_with_flights(
    segments: DataFrame, flights: DataFrame, how: str = "inner", table: DataFrame | None = None
) -> DataFrame:
    """Segment rows joined to their flight; the hot charter flight is salted across tasks.

    Where ``segments`` is costly to compute, ``table`` is the segment table that it comes from.
    """
    return spread_join(segments, flights, "flight_id", how, table)


def segments_by_ticket(segments: DataFrame, flights: DataFrame, how: str = "inner") -> DataFrame:
    """``segments_with_flights`` dealt out by ticket, for sums per ticket.

    A ticket has few segments, so summing them where they are joined would hold nearly every row
    in memory beside the join and shuffle almost as many.
    """
    return segments_with_flights(segments, flights, how).repartition("ticket_no")


def flight_duration(flights: DataFrame) -> DataFrame:
    """Flights with ``duration``: whole seconds aboard between actual departure and arrival."""
    return flights.withColumn("duration", elapsed_seconds("actual_departure", "actual_arrival"))
