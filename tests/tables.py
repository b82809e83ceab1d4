"""Small hand-built airline tables for edge-case tests. All rows are invented."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

SCHEMAS = {
    "bookings": "book_ref string, book_date timestamp, total_amount decimal(12,2)",
    "tickets": "ticket_no string, book_ref string, passenger_id string, passenger_name string, contact_data string",
    "ticket_flights": "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(10,2)",
    "flights": (
        "flight_id bigint, flight_no string, scheduled_departure timestamp, scheduled_arrival timestamp, "
        "departure_airport string, arrival_airport string, status string, aircraft_code string, "
        "actual_departure timestamp, actual_arrival timestamp"
    ),
    "airports": (
        "airport_code string, airport_name string, city string, longitude double, latitude double, timezone string"
    ),
    "aircrafts": "aircraft_code string, model string, range_km int",
    "seats": "aircraft_code string, seat_no string, fare_conditions string",
}

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0, month: int = 3) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, minute, second, tzinfo=UTC)


def money(v: str) -> Decimal:
    return Decimal(v)


def frame(spark, name: str, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def flight(fid, dep="AAA", arr="BBB", status="Arrived", code="M1", sd=None, sa=None, ad=None, aa=None):
    """A flight row; scheduled times default to 1 March 10:00-12:00 UTC."""
    sd = sd or ts(1, 10)
    sa = sa or ts(1, 12)
    if status == "Arrived":
        ad = ad or sd
        aa = aa or sa
    return (fid, f"F{fid}", sd, sa, dep, arr, status, code, ad, aa)


def airport(code, city):
    return (code, f"{city} airport", city, 0.0, 0.0, "UTC+00:00")
